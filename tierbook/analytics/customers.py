"""Customer analytics: entity resolution, top customers by revenue and unassigned accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierbook.functions.money import share_of_total, total
from tierbook.functions.text import name_key
from tierbook.operators.graphs import connected_components
from tierbook.operators.joins import lookup_join, filter_not_null
from tierbook.operators.ordered import number_rows
from tierbook.operators.staging import materialize

_ACCOUNT_KEY = ("source", "customer_key")


def find_unassigned_customers(lines_df: DataFrame) -> DataFrame:
    """Rank accounts with unassigned lines by descending revenue, and add the rep of their latest assigned line."""
    unassigned_df = (
        lines_df.filter(F.isnull("sales_rep"))
        .groupBy(*_ACCOUNT_KEY)
        .agg(F.count("*").alias("line_count"), total("revenue_amount").alias("revenue"))
    )
    ranked_df = number_rows(
        unassigned_df,
        ["source"],
        [F.desc("revenue"), F.asc_nulls_last("customer_key")],
        "priority",
    )
    latest_reps_df = (
        filter_not_null(lines_df, "sales_rep", "customer_key")
        .groupBy(*_ACCOUNT_KEY)
        .agg(
            F.max_by("sales_rep", F.struct("comm_period", "line_id")).alias("last_rep")
        )
    )
    return ranked_df.join(latest_reps_df, list(_ACCOUNT_KEY), "left").select(
        *_ACCOUNT_KEY, "line_count", "revenue", "last_rep", "priority"
    )


def get_top_customers_by_revenue(lines_df: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` customers by revenue for each rep and year, with their share of the rep's revenue.

    Spark also applies the rank limit before the shuffle, so no single task receives all of a rep's customers.
    """
    rep_year_keys = ["sales_rep", "rev_year"]
    normalized_df = lines_df.withColumns(
        {"rev_year": F.year("rev_date"), "customer_name": name_key("customer")}
    )
    customer_totals_df = (
        filter_not_null(normalized_df, "sales_rep", "rev_date", "customer_name")
        .groupBy(*rep_year_keys, "customer_name")
        .agg(total("revenue_amount").alias("revenue"), F.count("*").alias("line_count"))
    )
    rep_totals_df = customer_totals_df.groupBy(*rep_year_keys).agg(
        F.sum("revenue").alias("rep_revenue")
    )
    revenue_rank = F.row_number().over(
        Window.partitionBy(*rep_year_keys).orderBy(F.desc("revenue"), "customer_name")
    )
    return (
        customer_totals_df.withColumn("place", revenue_rank)
        .filter(F.col("place") <= top_n)
        .join(rep_totals_df, rep_year_keys)
        .withColumn("share", share_of_total("revenue", "rep_revenue"))
        .select(
            *rep_year_keys, "place", "customer_name", "revenue", "line_count", "share"
        )
    )


def cluster_customer_accounts(lines_df: DataFrame) -> DataFrame:
    """Cluster accounts across all sources that are transitively connected by shared customer names.

    Each graph node is a name, identified by its lowest line ID, and each account links all of its names to
    one representative name. A name shared by many accounts therefore adds no edges, and an account with many
    names forms a star rather than a clique. The cluster ID is the lowest line ID in the cluster.
    """
    account_names_df = materialize(
        filter_not_null(lines_df, "customer_key")
        .groupBy(*_ACCOUNT_KEY, name_key("customer").alias("name"))
        .agg(
            F.min("line_id").alias("first_line"), F.sum("sales_amount").alias("sales")
        ),
        "account-names",
    )
    name_nodes_df = account_names_df.groupBy("name").agg(
        F.min("first_line").alias("name_node")
    )
    account_nodes_df = materialize(
        lookup_join(account_names_df, name_nodes_df, "name").drop("name"), "name-uses"
    )
    accounts_df = account_nodes_df.groupBy(*_ACCOUNT_KEY).agg(
        F.coalesce(F.min("name_node"), F.min("first_line")).alias("node"),
        F.min("first_line").alias("account_line"),
        F.sum("sales").alias("account_sales"),
    )
    edges_df = lookup_join(
        filter_not_null(account_nodes_df, "name_node"), accounts_df, _ACCOUNT_KEY
    ).selectExpr("name_node AS a", "node AS b")
    clustered_df = lookup_join(accounts_df, connected_components(edges_df), "node")
    clustered_df = materialize(
        clustered_df.withColumn("component", F.coalesce("component", "node")),
        "clustered",
    )
    cluster_stats_df = clustered_df.groupBy("component").agg(
        F.min("account_line").alias("cluster_id"),
        F.count("*").alias("cluster_accounts"),
        total("account_sales").alias("cluster_sales"),
    )
    return lookup_join(clustered_df, cluster_stats_df, "component").select(
        *_ACCOUNT_KEY, "cluster_id", "cluster_accounts", "cluster_sales"
    )
