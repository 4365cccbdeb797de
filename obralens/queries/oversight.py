"""Audit and analytics queries over the portfolio and its history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from obralens.learning import models
from obralens.plans import geography, oversight, peers, reports, standstills, trends
from obralens.plans.gold import schedule_duration_columns
from obralens.plans.projects import deduplicate_listings
from obralens.queries.portfolio import Portfolio

# Start months of the analysis period and the report feed.
STUDY_START = date(2020, 1, 1)
FEED_START = date(2024, 1, 1)


def missing_gap_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down projects with a null gap, and their spend, by cause.

    One row per lifecycle and cause: no form, or a form missing one or both progress values. The gap
    is null for most of the portfolio, and each cause needs a different fix.
    """
    return oversight.missing_gap_causes(Portfolio(spark, data_dir).projects())


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the gaps and alerts based on reported versus imputed physical progress.

    One row per lifecycle and source of physical progress: the form, the listing, or one of the two
    imputation rules.
    """
    portfolio = Portfolio(spark, data_dir)
    return oversight.alert_evidence(
        portfolio.listings(), portfolio.forms(), portfolio.as_of
    )


def audit_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 active critical projects per region by financial exposure.

    `place` is the rank by `exposure`, the project's cost times its gap. This directs limited audit
    capacity to the projects with the most money at stake in each region.
    """
    return oversight.audit_shortlist(Portfolio(spark, data_dir).projects(closed=False))


def spending_without_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find projects that have spent their budget with little or no reported physical progress.

    One row per project with at least 90% spent and physical progress below 10% or null.
    `missed_by_gap` flags those that the gap bands alone would not detect.
    """
    return oversight.spending_without_progress(Portfolio(spark, data_dir).projects())


def start_delay_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors and regions by the delay from registration to start.

    One row per sector and per region, with the exact median and 90th percentile in days. Start
    dates before registration are invalid; they are counted but excluded from the statistics.
    """
    projects = deduplicate_listings(Portfolio(spark, data_dir).listings(closed=False))
    return oversight.start_delay_bottlenecks(
        projects.withColumns(schedule_duration_columns())
    )


def overdue_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active, unfinished projects that are past their planned end date.

    One row per project with a valid schedule. `overrun_ratio` is days overdue divided by days
    planned, which makes short and long projects comparable.
    """
    portfolio = Portfolio(spark, data_dir)
    return oversight.overdue_projects(portfolio.projects(closed=False), portfolio.as_of)


def entity_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each executing entity with its sector peers.

    One row per sector and entity, aggregated over active projects: how many have a gap, are in
    alert or have stalled, the cost-weighted gap, and the entity's alert rate alongside that of the
    rest of the sector.
    """
    return peers.entity_scorecard(Portfolio(spark, data_dir).projects(closed=False))


def schedule_realism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each active project's planned duration with actuals from similar closed projects.

    One row per project with a valid schedule. `verdict` is OPTIMISTIC or INFLATED outside the
    middle 80% of closed projects with the same purpose and cost band, given at least 20 such peers.
    """
    return peers.schedule_realism(
        deduplicate_listings(Portfolio(spark, data_dir).listings())
    )


def hidden_alerts_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the additional alerts per region if every project had a measurable gap.

    One row per region. Low reporting coverage makes a region look better than it is, so unmeasured
    projects are assigned the alert rate of similar measured projects.
    """
    return peers.estimate_undetected_alerts(Portfolio(spark, data_dir).projects())


def cost_growth_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cost changes since approval, and the associated gaps, by sector.

    One row per sector and `cost_change`: REDUCED, UNCHANGED, GROWN, or OVERRUN (growth above 25%).
    Projects are excluded unless both the approved and current costs are positive.
    """
    return oversight.cost_growth_by_sector(Portfolio(spark, data_dir).projects())


def problem_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the problem categories that are overrepresented in each sector and region.

    One row per sector or region and problem category, excluding OTRO. `lift` is the category's
    share in the group divided by its overall share, and `is_main` flags the most common category.
    """
    return oversight.problem_bottlenecks(
        Portfolio(spark, data_dir).projects(classified=True)
    )


def alert_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster alert and critical projects into hotspots by linking those at most 5 km apart.

    One row per geolocated project, with its hotspot's ID (the lowest project code) and size.
    Clusters can cross boundaries, so they reveal concentrations that regional totals split up.
    """
    points = geography.alert_map_points(Portfolio(spark, data_dir).projects())
    return geography.alert_hotspots(points)


def gap_by_start_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap statistics for each start-year cohort.

    One row per start year, with the mean, exact median, 90th percentile and alert rate. Shows
    whether misalignment is confined to older projects or also affects recent ones.
    """
    return trends.gap_by_start_cohort(Portfolio(spark, data_dir).projects(closed=False))


def open_project_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly backlog of open projects per sector.

    One row per sector and month from January 2020 to the as-of month, including months with no
    activity. A growing backlog means registrations exceed closures, adding to the monitoring load.
    """
    portfolio = Portfolio(spark, data_dir)
    projects = deduplicate_listings(portfolio.listings())
    return trends.open_project_backlog(
        projects, STUDY_START, portfolio.as_of.date().replace(day=1)
    )


def time_to_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long projects stay open by sector, region and registration year.

    One row per group and duration in days, with the Kaplan-Meier `share_open`. Open projects are
    included as right-censored; averaging only closed ones would make slow groups look fast.
    """
    portfolio = Portfolio(spark, data_dir)
    return trends.time_to_closure(
        deduplicate_listings(portfolio.listings()), portfolio.as_of
    )


def monthly_spend_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly spend per sector for the current year.

    Twelve rows per sector, unpivoted from the forms' monthly columns: the number of projects with
    positive spend, the monthly total and the year-to-date total. Refunds count as negative amounts.
    """
    portfolio = Portfolio(spark, data_dir)
    f12b = portfolio.table("f12b")
    return trends.monthly_spend_by_sector(portfolio.listings(), f12b, portfolio.as_of)


def gap_band_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap band history of each project code as validity intervals (SCD Type 2).

    One row per run of consecutive reports in the same band, valid until the next run starts. The
    fact table holds only the latest state; the history also shows gaps that were later corrected.
    """
    return reports.gap_band_history(Portfolio(spark, data_dir).reports())


def gap_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and timing of transitions between gap bands.

    One row per pair of bands, with the interval count, mean duration in days and share of all
    intervals in the source band. A null `to_band` means the interval is still open.
    """
    history = reports.gap_band_history(Portfolio(spark, data_dir).reports())
    return reports.gap_band_transitions(history)


def stalled_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active projects whose reports show no physical progress for over 90 days.

    One row per stalled period, with the amount spent during it and when work resumed, if it has.
    These projects report on time, so the reporting delay band never flags them.
    """
    portfolio = Portfolio(spark, data_dir)
    active_projects = deduplicate_listings(portfolio.listings(closed=False))
    return standstills.stalled_works(portfolio.reports(), active_projects)


def gap_month_end_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time snapshots of the gap band distribution at each month end.

    One row per band and month since January 2024. Only reports received by month end count, so
    late-arriving data never changes past snapshots. `n_carried` counts the codes whose state is
    carried forward from an earlier month.
    """
    portfolio = Portfolio(spark, data_dir)
    last_month = portfolio.as_of.date().replace(day=1)
    return reports.gap_month_end_trend(portfolio.reports(), FEED_START, last_month)


def gap_coverage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each project has a measurable gap.

    One row per project, with 20% held out in the TEST fold. The only features are size, age,
    location and institution; if these are enough to predict coverage, the measured gaps are a
    biased sample.
    """
    return models.estimate_gap_coverage(Portfolio(spark, data_dir).projects())


def physical_progress_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict physical progress for every form that reports financial progress.

    One row per such form. Forms that also report physical progress get an 80/20 train/test split;
    those that need the estimate are in the UNLABELLED fold. No pipeline layer uses the predictions.
    """
    return models.estimate_physical_progress(Portfolio(spark, data_dir).forms())
