"""Resolve free-text town names against the official gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from demandloom.functions.text import fold_name
from demandloom.operators.joins import lookup_join
from demandloom.plans import query
from demandloom.sources.tables import read_table

OFFICIAL_COLUMNS = ("cod_ibge", "nome_oficial", "uf_oficial")


@query
def resolve_towns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each raw town name to its official code, name and state, or give a failure reason."""
    sales = read_table(spark, input_dir, "branch_sales")
    spellings = sales.groupBy("xmun").agg(count("*").alias("n_rows"))
    return resolve_spellings(spark, input_dir, spellings)


def resolve_spellings(
    spark: SparkSession, input_dir: str, spellings: DataFrame
) -> DataFrame:
    """Resolve distinct spellings using the alias and gazetteer tables in ``input_dir``."""
    lookups = [
        read_table(spark, input_dir, name) for name in ("town_aliases", "gazetteer")
    ]
    return match_towns(spellings.filter(col("xmun").isNotNull()), *lookups)


def match_towns(
    spellings: DataFrame, aliases: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Add ``status``, the corrected name and the official town to distinct ``xmun`` spellings.

    Each spelling is matched exactly against the aliases. Its correction is then matched against
    the gazetteer, ignoring case, accents and leading or trailing spaces. The status is 'unlisted'
    (no alias), 'conflict' (corrections disagree), 'unknown' (not in the gazetteer), 'ambiguous'
    (several towns share the name) or 'matched'. Both lookups are first aggregated to one row per
    join key to prevent fan-out.
    """
    normalized_name = fold_name("nome_correto")
    corrections = (
        aliases.dropna()
        .groupBy("xmun")
        .agg(
            F.min("nome_correto").alias("_correction"),
            F.min(normalized_name).alias("_name"),
            (F.min(normalized_name) == F.max(normalized_name)).alias("_agreed"),
        )
    )
    towns_by_name = gazetteer.groupBy(fold_name("nome_oficial").alias("_name")).agg(
        count("*").alias("_namesakes"), F.min(struct(*OFFICIAL_COLUMNS)).alias("_town")
    )
    status = (
        when(col("_correction").isNull(), "unlisted")
        .when(~col("_agreed"), "conflict")
        .when(col("_namesakes").isNull(), "unknown")
        .when(col("_namesakes") > 1, "ambiguous")
        .otherwise("matched")
    )
    matched_town = when(status == "matched", col("_town"))
    return spellings.join(
        lookup_join(corrections, towns_by_name, ["_name"]), "xmun", "left"
    ).select(
        *spellings.columns,
        status.alias("status"),
        when(col("_agreed"), col("_correction")).alias("nome_correto"),
        *[matched_town[name].alias(name) for name in OFFICIAL_COLUMNS],
    )


def get_town_codes(resolved: DataFrame) -> DataFrame:
    """Return the distinct ``cod_ibge`` codes of the matched spellings."""
    return resolved.select("cod_ibge").dropna().distinct()
