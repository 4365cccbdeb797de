"""The five dimensions of the star schema."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    equal_null,
    lit,
    month,
    quarter,
    struct,
    to_json,
    year,
)

from obralens.functions.dates import UNKNOWN_DATE_KEY, to_date_key, month_name
from obralens.operators.joins import lookup_join
from obralens.operators.ordering import first_per_key, with_row_number
from obralens.operators.shaping import stack_rows
from obralens.plans.projects import LISTING_ORDER
from obralens.schema import CATEGORY, CODE, PROBLEM
from obralens.sources.keyed_table import KeyedTable
from obralens.sources.storage import checkpoint_reliably

FIRST_DAY = date(2000, 1, 1)
LAST_DAY = date(2035, 12, 31)

# Columns of the project dimension, which is keyed by project code.
PROJECT_ATTRIBUTES = (
    CODE,
    "estado",
    "situacion",
    "lifecycle",
    "expediente_tecnico",
    "tiene_f8",
    "tiene_f12b",
    "tiene_avan_fisico",
    "culminada",
    "informe_cierre",
    CATEGORY,
    PROBLEM,
    "ult_estado_situacional",
)


@dataclass(frozen=True)
class Dimension:
    """A dimension with sequential surrogate keys, assigned from 1 in natural key order."""

    table: str
    surrogate_key: str
    natural_key: tuple[str, ...]
    attributes: tuple[str, ...]

    def members(self, listings: DataFrame) -> DataFrame:
        """Deduplicate by natural key, using the first listing when attributes conflict."""
        first_listings = first_per_key(listings, self.natural_key, LISTING_ORDER)
        return first_listings.select(*self.natural_key, *self.attributes)

    def build(self, listings: DataFrame) -> DataFrame:
        """Build the dimension from listings or the silver or gold rows derived from them."""
        return with_row_number(
            self.members(listings), self.natural_key, self.surrogate_key
        )

    def add_members(self, table: KeyedTable, listings: DataFrame) -> None:
        """Append new members to a stored dimension, preserving existing surrogate keys."""
        table.upsert(self.new_members(table, listings))

    def new_members(self, table: KeyedTable, listings: DataFrame) -> DataFrame:
        """Return members missing from a stored dimension, assigning the next surrogate keys."""
        max_key = (
            table.read(with_replaced=True).agg(F.max(self.surrogate_key)).first()[0]
            or 0
        )
        missing_members = table.absent(self.members(listings))
        return with_row_number(
            missing_members, self.natural_key, self.surrogate_key, first=max_key + 1
        )

    def conflicts(self, listings: DataFrame) -> DataFrame:
        """Count, per attribute, conflicting members and listings that differ from the dimension.

        A null natural key counts as a member, as it does in the dimension.
        """
        join_key = to_json(struct(*self.natural_key)).alias("member")
        chosen_columns = (col(name).alias(f"chosen_{name}") for name in self.attributes)
        members = checkpoint_reliably(
            self.members(listings).select(join_key, *chosen_columns)
        )
        joined = lookup_join(
            listings.select("*", join_key), members, ["member"], "row_no", how="inner"
        )
        is_mismatch = {
            name: ~equal_null(name, f"chosen_{name}") for name in self.attributes
        }
        mismatch_aggs = (
            count_if(is_mismatch[name]).alias(name) for name in self.attributes
        )
        mismatch_counts = joined.groupBy("member").agg(*mismatch_aggs)

        def summarise_attribute(name: str) -> list:
            n_mismatched = coalesce(F.sum(name), lit(0))
            return [self.table, name, count("*"), count_if(col(name) > 0), n_mismatched]

        output_columns = [
            "dimension",
            "attribute",
            "n_members",
            "n_conflicting",
            "n_misdescribed",
        ]
        return mismatch_counts.agg(
            stack_rows(output_columns, map(summarise_attribute, self.attributes))
        )


LOCATION = Dimension(
    table="dim_ubicacion",
    surrogate_key="sk_ubicacion",
    natural_key=("ubigeo",),
    attributes=("departamento", "provincia", "distrito", "latitud", "longitud"),
)
INSTITUTION = Dimension(
    table="dim_institucion",
    surrogate_key="sk_institucion",
    natural_key=("sector", "entidad"),
    attributes=("nivel",),
)
STRUCTURE = Dimension(
    table="dim_estructura",
    surrogate_key="sk_estructura",
    natural_key=("funcion",),
    attributes=("tipo_inversion", "marco"),
)
KEYED_DIMENSIONS = (LOCATION, INSTITUTION, STRUCTURE)


def build_project_dimension(projects: DataFrame) -> DataFrame:
    """Select the project code, status, form flags and latest problem, skipping missing columns."""
    return projects.select(
        *(name for name in PROJECT_ATTRIBUTES if name in projects.columns)
    )


def build_date_dimension(spark: SparkSession) -> DataFrame:
    """Build one row per day from `FIRST_DAY` to `LAST_DAY` (13,149 rows, so safe to broadcast)."""
    day_offsets = spark.range((LAST_DAY - FIRST_DAY).days + 1, numPartitions=1)
    return day_offsets.select(
        date_add(lit(FIRST_DAY), col("id").cast("int")).alias("fecha")
    ).select(
        "fecha",
        year("fecha").alias("anio"),
        month("fecha").alias("mes"),
        quarter("fecha").alias("trimestre"),
        month_name("fecha").alias("nombre_mes"),
        to_date_key("fecha").alias("sk_tiempo"),
    )


def with_unknown_date_member(date_dimension: DataFrame) -> DataFrame:
    """Add an unknown member for missing dates, since some BI tools drop unmatched fact rows."""
    unknown = date_dimension.sparkSession.range(
        UNKNOWN_DATE_KEY, UNKNOWN_DATE_KEY + 1, numPartitions=1
    ).toDF("sk_tiempo")
    return date_dimension.unionByName(unknown, allowMissingColumns=True)
