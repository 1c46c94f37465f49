"""Property valuation models: rent estimates, holding returns and a price index."""

from collections import defaultdict
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    sort_array,
    struct,
    trunc,
    when,
)

from rentledger.functions.dates import month_index
from rentledger.functions.returns import monthly_log_return
from rentledger.models.linear import fit_linear_regression, one_hot
from rentledger.operators.months import explode_range
from rentledger.operators.portfolio import find_resales
from rentledger.period import LAST_CLOSED_YEAR
from rentledger.sources.erp import Erp, Source
from rentledger.sources.literals import create_literal_df
from rentledger.sources.scratch import materialize
from rentledger.sources.tables import LEASES, PROPERTIES, PROPERTY_TYPES, SALES


def rent_estimate_model(
    spark: SparkSession, source: Source, *, scored_from: date = LAST_CLOSED_YEAR.start
) -> DataFrame:
    """Estimate rent for properties registered from ``scored_from`` on, training on older ones.

    The model is log-log: rent is a power of the list price times a factor per property type.
    """
    properties = Erp(spark, source)[PROPERTIES]
    is_new = col("criado_em").cast("date") >= scored_from
    has_prices = (col("valor_venda") > 0) & (col("valor_aluguel") > 0)
    log_price = log(greatest("valor_venda", lit(0.01)))
    features = [log_price, *one_hot(col("tipo"), PROPERTY_TYPES[1:])]
    log_rent = fit_linear_regression(
        properties.filter(~is_new & has_prices), features, log("valor_aluguel")
    )
    return properties.filter(is_new).select(
        "id_imovel", "valor_aluguel", exp(log_rent).alias("aluguel_estimado")
    )


def property_holding_returns(
    spark: SparkSession, source: Source, *, min_months: int = 12
) -> DataFrame:
    """Return the annual growth factor for each holding period of at least ``min_months``.

    The factor is one plus the internal rate of return (IRR) on the purchase price, given the resale
    price and monthly rents net of the agency's fee: 1.10 means 10% a year.
    """
    sales, leases = Erp(spark, source).read(SALES, LEASES)
    holdings = (
        find_resales(sales)
        .select(
            col("compra.id_venda").alias("id_venda"),
            col("revenda.id_venda").alias("id_revenda"),
            "id_imovel",
            (
                month_index("revenda.data_venda") - month_index("compra.data_venda")
            ).alias("meses"),
            month_index("compra.data_venda").alias("bought"),
            col("compra.valor_venda").cast("double").alias("price"),
            col("revenda.valor_venda").cast("double").alias("proceeds"),
        )
        .filter(col("meses") >= min_months)
    )
    net_rent = col("valor_aluguel") * (1 - col("taxa_administracao"))
    lease_periods = (
        leases.filter(net_rent > 0)
        .groupBy(
            col("id_imovel").alias("let"),
            month_index("data_inicio").alias("first"),
            month_index("data_fim").alias("last"),
        )
        .agg(F.sum(net_rent).alias("rent"))
    )

    # Months are offsets from the purchase. A holding without rents keeps its months, with null rent.
    first_month = greatest(col("first") - col("bought"), lit(1))
    last_month = least(col("last") - col("bought"), col("meses"))
    holding_leases = holdings.join(
        lease_periods,
        (col("id_imovel") == col("let")) & (first_month <= last_month),
        "left",
    )
    rent_flow = when(col("amount").isNotNull(), struct("month", "amount"))
    resale_flow = struct(col("meses").alias("month"), col("proceeds").alias("amount"))
    cash_flows = (
        explode_range(holding_leases, "month", first_month, last_month)
        .groupBy(*holdings.columns, "month")
        .agg(F.sum("rent").cast("double").alias("amount"))
        .groupBy(*holdings.columns)
        .agg(
            array_append(sort_array(collect_list(rent_flow)), resale_flow).alias(
                "receipts"
            )
        )
    )
    annual_growth = exp(12 * monthly_log_return(col("price"), col("receipts")))
    return cash_flows.select(*holdings.columns[:4], annual_growth.alias("fator_anual"))


def repeat_sales_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a quarterly repeat-sales price index (Bailey, Muth and Nourse, 1963).

    The first quarter is the base, at 100. Spark aggregates resales to one row per pair of quarters,
    which is sufficient for the least-squares fit and does not grow with the number of sales.
    """
    price_ratio = col("revenda.valor_venda").cast("double") / col("compra.valor_venda")
    pairs = materialize(
        find_resales(Erp(spark, source)[SALES])
        .groupBy(
            trunc("compra.data_venda", "quarter").alias("bought"),
            trunc("revenda.data_venda", "quarter").alias("sold"),
        )
        .agg(count("*").alias("pares"), F.sum(log(price_ratio)).alias("log_growth"))
        .filter(col("bought") != col("sold"))
    )
    levels = _solve_index_levels(pairs.collect())
    pair_counts = (
        pairs.select(explode(array("bought", "sold")).alias("trimestre"), "pares")
        .groupBy("trimestre")
        .agg(F.sum("pares").alias("pares"))
    )
    index_df = create_literal_df(spark, levels.items(), "trimestre date, indice double")
    return index_df.join(pair_counts, "trimestre")


def _solve_index_levels(pairs: list[Row]) -> dict[date, float]:
    """Solve the normal equations for the quarters connected to the base quarter by resales."""
    quarters = _find_connected_quarters(pairs)
    quarter_index = {quarter: index for index, quarter in enumerate(quarters)}
    xtx = np.zeros((len(quarter_index), len(quarter_index)))
    xty = np.zeros(len(quarter_index))
    for pair in pairs:
        if pair.bought in quarter_index:
            indices = [quarter_index[pair.bought], quarter_index[pair.sold]]
            signs = np.array([-1, 1])
            xtx[np.ix_(indices, indices)] += pair.pares * np.outer(signs, signs)
            xty[indices] += pair.log_growth * signs
    log_levels = np.zeros(len(quarter_index))
    log_levels[1:] = np.linalg.solve(xtx[1:, 1:], xty[1:])
    return dict(zip(quarters, (100 * np.exp(log_levels)).tolist(), strict=True))


def _find_connected_quarters(pairs: list[Row]) -> list[date]:
    neighbours = defaultdict(set)
    for pair in pairs:
        neighbours[pair.bought].add(pair.sold)
        neighbours[pair.sold].add(pair.bought)
    visited, frontier = set(), set(sorted(neighbours)[:1])
    while frontier:
        visited |= frontier
        frontier = set().union(*(neighbours[quarter] for quarter in frontier)) - visited
    return sorted(visited)
