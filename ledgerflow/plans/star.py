"""The curated ledger as a star: a narrow fact table and small label tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.joins import join_checked
from ledgerflow.plans.publish import curate_usd_ledger
from ledgerflow.schemas import USD_LEDGER_COLUMNS
from ledgerflow.session import run_folder

# Dimension -> the label columns that move there.
DIMENSIONS = {
    "institution": ("descripcionNivel", "descripcionEntidad", "descripcionUnidadResponsable"),
    "programme": (
        "descripcionTipoPresupuesto_ClasePrograma",
        "descripcionPrograma",
        "descripcionSubprograma",
        "descripcionProyecto_Actividad",
    ),
    "function": ("finalidad", "funcion", "subfuncion"),
    "economic_class": ("grupoEconomico", "subgrupoEconomico", "categoriaEconomica"),
    "object_of_expense": ("grupoObjetoGasto", "subgrupoObjetoGasto", "objetoGasto"),
    "funding": ("descripcionFuenteFinanciamiento", "descripcionOrganismoFinanciador"),
    "administration": ("departamento", "descripcionUAF", "nombreNivelFinanciero", "descripcionClasificacion"),
}


def publish_star(ledger: DataFrame, target: str) -> None:
    """Write ``target/<dimension>`` for each dimension and ``target/fact``, partitioned by anio.

    A dimension holds each distinct combination of its labels once, NULLs
    equal, with a key that is unique within this publication. ``ledger``
    should be a stored table: it is read once per dimension, two to four
    columns each, and once for the facts.
    """
    spark = ledger.sparkSession
    labels = {c for columns in DIMENSIONS.values() for c in columns}
    fact = ledger.select(
        *[c for c in ledger.columns if c not in labels],
        *[F.struct(*columns).alias(name) for name, columns in DIMENSIONS.items()],
    )
    for name, columns in DIMENSIONS.items():
        key = f"{name}_key"
        # Written before its keys are used, so that they stay as they are.
        ledger.select(*columns).distinct().select(F.monotonically_increasing_id().alias(key), *columns).write.parquet(
            f"{target}/{name}"
        )
        # A struct equals another when their fields do, NULL fields included.
        keys = spark.read.parquet(f"{target}/{name}").select(F.struct(*columns).alias(name), key)
        fact = join_checked(fact, keys, name, "left").drop(name)
    fact.hint("rebalance", "anio").write.partitionBy("anio").parquet(f"{target}/fact")


def read_star(spark: SparkSession, target: str) -> DataFrame:
    """The fact table joined back to its dimensions, in the ledger's columns.

    Raises an error at the first fact whose key a dimension lacks.
    """
    rows = spark.read.parquet(f"{target}/fact")
    for name, columns in DIMENSIONS.items():
        key = f"{name}_key"
        dimension = spark.read.parquet(f"{target}/{name}").select(key, F.struct(*columns).alias(name))
        rows = join_checked(rows, dimension, key, "left")
        missing = F.raise_error(F.concat(F.lit(f"no {name} for key "), F.coalesce(F.col(key).cast("string"), F.lit("NULL"))))
        found = F.when(F.col(name).isNull(), missing.cast(dimension.schema[name].dataType)).otherwise(F.col(name))
        rows = rows.withColumn(name, found)
    owner = {c: name for name, columns in DIMENSIONS.items() for c in columns}
    return rows.select(*[F.col(owner[c])[c].alias(c) if c in owner else F.col(c) for c in USD_LEDGER_COLUMNS])


def publish_dashboard_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the curated US dollar ledger as a star and return it joined back."""
    target = run_folder(spark, "dashboard_star")
    publish_star(curate_usd_ledger(spark, data_dir), target)
    return read_star(spark, target)
