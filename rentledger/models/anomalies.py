"""Anomaly scores for prioritizing ledger entries in an audit."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    dayofmonth,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    posexplode,
    signum,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rentledger.functions.money import or_zero
from rentledger.functions.text import normalize_name
from rentledger.operators.accounts import classify_titles
from rentledger.operators.joins import broadcast_if_small, salted_lookup
from rentledger.operators.ledger import union_titles, is_receivable
from rentledger.session import run_in_parallel
from rentledger.sources.erp import Erp, Source
from rentledger.sources.scratch import materialize
from rentledger.sources.tables import ACCOUNTING_TABLES, TITLE_ORIGINS

_DISPLAY_COLUMNS = ("origem_sistema", "id_titulo", "data_emissao", "valor")
_FEATURE_NAMES = ("size", "route", "day", "term", "delay")
_UNPAID_BIN = 99
# Prior added to each counterparty's observed variance: amounts are assumed to vary by about 25%.
_MIN_LOG_VARIANCE = 0.25**2


def ledger_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an anomaly score for every ledger entry, where 0 is the most typical.

    ``escore`` sums four components, each a surprisal in bits, and ``motivo`` names the largest:

    - ``valor``: rarity of an amount of this size on the account;
    - ``conta``: rarity of the title's side (receivable or payable) and origin on the account;
    - ``prazo``: the highest rarity among issue day, payment term and payment delay;
    - ``contraparte``: how rarely this person or supplier uses the account, plus how far the
      amount deviates from their other titles on it.

    The first three use per-account histograms (HBOS; Goldstein and Dengel, 2012).
    """
    receivables, payables, accounts = Erp(spark, source).read(*ACCOUNTING_TABLES)
    person_key = when(col("id_pessoa").isNotNull(), xxhash64("id_pessoa"))
    party_key = when(is_receivable(), person_key).otherwise(
        xxhash64(normalize_name("fornecedor"))
    )
    entries = materialize(
        union_titles(receivables, payables)
        .withColumns({"party": party_key, **_binned_features()})
        .select(*_DISPLAY_COLUMNS, "id_conta", "party", "log_amount", *_FEATURE_NAMES)
    )
    rarity, party_stats = run_in_parallel(
        spark,
        lambda: _compute_bin_rarity(entries),
        lambda: _compute_counterparty_stats(entries),
    )

    scored = salted_lookup(
        entries, party_stats, ["party", "id_conta"], "left", salt="id_titulo"
    )
    scored = classify_titles(scored, accounts)
    rarity = broadcast_if_small(rarity)
    for index, feature in enumerate(_FEATURE_NAMES):
        bins = rarity.filter(col("trait") == index)
        bins = bins.selectExpr(
            "id_conta", f"bin AS {feature}", f"bits AS {feature}_bits"
        )
        scored = scored.join(bins, ["id_conta", feature], "left")

    components = {
        "valor": or_zero("size_bits"),
        "conta": or_zero("route_bits"),
        "prazo": or_zero(greatest("day_bits", "term_bits", "delay_bits")),
        "contraparte": or_zero("account_bits") + or_zero(_amount_surprisal()),
    }
    named_scores = (
        struct(bits.alias("bits"), lit(n).alias("name"))
        for n, bits in components.items()
    )
    return scored.select(
        "origem_sistema",
        "id_titulo",
        col("data_emissao").alias("data_lancamento"),
        "codigo",
        "valor",
        *(bits.alias(f"escore_{name}") for name, bits in components.items()),
        sum(components.values()).alias("escore"),
        greatest(*named_scores)["name"].alias("motivo"),
    )


def _binned_features() -> dict[str, Column]:
    """Bin each feature coarsely, so that an account's histograms have a few hundred rows."""

    def bin_date_diff(end_column: str, start_column: str) -> Column:
        days = datediff(end_column, start_column)
        return (signum(days) * ceil(log2(1 + F.abs(days)))).cast("long")

    log_amount = signum("valor_face") * log1p(F.abs("valor_face"))
    origin_index = array_position(lit(list(TITLE_ORIGINS)), col("origem")) + 1
    return {
        "log_amount": log_amount,
        "size": floor(log_amount * 2),
        "route": when(is_receivable(), origin_index).otherwise(-origin_index),
        "day": dayofmonth("data_emissao").cast("long"),
        "term": bin_date_diff("data_vencimento", "data_emissao"),
        "delay": coalesce(
            bin_date_diff("data_pagamento", "data_emissao"), lit(_UNPAID_BIN)
        ),
    }


def _compute_bin_rarity(titles: DataFrame) -> DataFrame:
    """Compute each bin's rarity in bits relative to the modal bin, per account and feature."""
    max_count = F.max("count").over(Window.partitionBy("id_conta", "trait"))
    return materialize(
        titles.select(
            "id_conta", posexplode(array(*_FEATURE_NAMES)).alias("trait", "bin")
        )
        .groupBy("id_conta", "trait", "bin")
        .count()
        .withColumn("bits", log2(max_count / col("count")))
    )


def _compute_counterparty_stats(entries: DataFrame) -> DataFrame:
    """Compute account rarity and log-amount moments per counterparty and account."""
    max_count = F.max("n").over(Window.partitionBy("party"))
    return materialize(
        entries.filter(col("party").isNotNull())
        .groupBy("party", "id_conta")
        .agg(
            count("*").alias("n"),
            F.sum("log_amount").alias("sum1"),
            F.sum(col("log_amount") ** 2).alias("sum2"),
        )
        .withColumn("account_bits", log2(max_count / col("n")))
    )


def _amount_surprisal() -> Column:
    """Return the amount's surprisal under a heavy-tailed fit to the counterparty's other titles."""
    log_amount = col("log_amount")
    num_others = col("n") - 1
    mean = try_divide(col("sum1") - log_amount, num_others)
    variance = try_divide(col("sum2") - log_amount**2, num_others) - mean**2
    return log2(
        1
        + (log_amount - mean) ** 2 / (greatest(variance, lit(0.0)) + _MIN_LOG_VARIANCE)
    )
