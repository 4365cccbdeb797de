"""Star schema tables built directly from the sources, and their validation checks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from obralens.operators.shaping import union_all
from obralens.plans import dimensions, star
from obralens.plans.projects import BAND_COLUMNS
from obralens.plans.validation import validate_star
from obralens.queries.portfolio import Portfolio
from obralens.schema import CODE
from obralens.session import run_concurrently


def project_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's gap, reporting delay and cost bands, and its budget execution rate.

    Returns one row per code, with the row numbers of its selected listing and form. The bands are
    the traffic-light indicators the dashboard uses for filtering and colouring. A band is SIN DATO
    when its input is missing.
    """
    projects_df = Portfolio(spark, data_dir).projects()
    return projects_df.select(
        CODE,
        "lifecycle",
        "row_no",
        "f12b_row_no",
        *BAND_COLUMNS,
        "pct_ejecucion_presupuestal"
    )


def fact_investments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with each project's measures, bands and foreign keys.

    Location, institution and structure are referenced by surrogate keys, and five dates by YYYYMMDD
    date keys (-1 for a missing date). The grain is one row per project, so BI tools can sum any
    measure without double counting.
    """
    portfolio = Portfolio(spark, data_dir)
    return star.build_fact(
        portfolio.projects(), star.keyed_dimensions(portfolio.listings())
    )


def dim_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the project dimension with identifiers, status, form flags and latest problem.

    Returns one row per code, built from the same listing and form as its fact row to keep the two
    consistent. The problem category is null for projects without a form.
    """
    return dimensions.build_project_dimension(
        Portfolio(spark, data_dir).projects(classified=True)
    )


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension with one row and surrogate key per district code.

    Names and coordinates vary across a district's listings, so all are taken from its first listing.
    A missing district code also gets a member. Keys start at 1, ordered by district code.
    """
    return dimensions.LOCATION.build(Portfolio(spark, data_dir).listings())


def dim_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the institution dimension with one row and surrogate key per sector and executing entity.

    An entity that appears in two sectors produces two members. The government level comes from the
    member's first listing. Keys start at 1, ordered by sector and entity.
    """
    return dimensions.INSTITUTION.build(Portfolio(spark, data_dir).listings())


def dim_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the structure dimension with one row and surrogate key per budget function.

    Investment type and legal framework come from the function's first listing;
    `dimension_conflicts` shows how poorly they represent its other projects.
    """
    return dimensions.STRUCTURE.build(Portfolio(spark, data_dir).listings())


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conflicts in dimension attributes, which are not functionally dependent on their keys.

    Returns one row per attribute of the three keyed dimensions, counting the members whose listings
    have conflicting values and the listings whose value differs from the dimension's.
    """
    listings_df = Portfolio(spark, data_dir).listings()
    audit_jobs = (
        partial(dimension.conflicts, listings_df)
        for dimension in dimensions.KEYED_DIMENSIONS
    )
    return union_all(run_concurrently(spark, audit_jobs))


def star_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate fact keys, null foreign keys, dates outside the calendar and row counts.

    Returns 15 findings, each with a count and, for fact table checks, a percentage of fact rows.
    Duplicate keys raise an error because they would cause double counting in the dashboard; all
    other findings are informational.
    """
    portfolio = Portfolio(spark, data_dir)
    keyed_dimensions = star.keyed_dimensions(portfolio.listings())
    return validate_star(star.build_star(portfolio.projects(), keyed_dimensions))


def fact_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate project count, cost and mean gap by calendar quarter for each of the five date roles.

    Returns one row per role and quarter. Projects whose date is missing or outside the calendar are
    grouped under a null quarter, so each role still sums to the portfolio total.
    """
    return star.totals_by_quarter(Portfolio(spark, data_dir).projects())
