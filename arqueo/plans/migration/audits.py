"""Audits of calculated interest and the accounts rebuilt from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnull, struct, when

from arqueo.functions.numbers import TOTAL, null_to_zero, total
from arqueo.functions.text import normalised
from arqueo.operators.ranking import collect_by_position, top_per_key
from arqueo.plans.migration.interest import UNIDENTIFIED
from arqueo.settings import FIRST_ONLINE_ACCOUNT
from arqueo.sources.scratch import stage


def audit_interest_rates(interest: DataFrame) -> DataFrame:
    """Summarize balances and interest by account type, with the difference between per-row and aggregate rounding."""
    totals_by_type = interest.groupBy("tipo_cuenta", "tasa_anual").agg(
        count("*").alias("registros"),
        F.min("saldo_inicial").alias("saldo_min"),
        F.max("saldo_inicial").alias("saldo_max"),
        total("saldo_inicial").alias("saldo_total"),
        total("interes_mensual").alias("interes_total"),
    )
    # One cent of monthly interest is 12 annual cents, so truncating fractional annual cents cannot affect rounding.
    annual_interest_cents = expr("saldo_total * tasa_anual")
    interest_on_total = (
        (annual_interest_cents - annual_interest_cents % 1).cast("decimal(30,0)") / 1200
    ).cast(TOTAL)
    return totals_by_type.withColumn(
        "rounding_gap", (col("interes_total") - interest_on_total).cast(TOTAL)
    )


def find_holder_conflicts(interest: DataFrame) -> DataFrame:
    """Find accounts with conflicting holder names and report the two most frequent names for each."""
    name_counts = stage(
        interest.filter(col("nombre") != UNIDENTIFIED)
        .groupBy("cuenta_id", "nombre")
        .count()
        .groupBy("cuenta_id", normalised("nombre").alias("name"))
        .agg(F.sum("count").alias("votes"))
    )
    conflicts = (
        name_counts.groupBy("cuenta_id")
        .agg(count("*").alias("names"), F.sum("votes").alias("named_rows"))
        .filter("names > 1")
    )
    top_names = (
        top_per_key(name_counts, ["cuenta_id"], [desc("votes"), "name"], 2)
        .groupBy("cuenta_id")
        .agg(collect_by_position(struct("name", "votes")).alias("leaders"))
    )
    return conflicts.join(top_names, "cuenta_id").selectExpr(
        *conflicts.columns,
        "get(leaders, 0).name AS top_name",
        "get(leaders, 0).votes AS top_rows",
        "get(leaders, 1).name AS second_name",
        "get(leaders, 1).votes AS second_rows",
    )


def diff_reloaded_accounts(
    accounts: DataFrame, rebuilt_accounts: DataFrame
) -> DataFrame:
    """Report what replacing the migrated ``accounts`` with ``rebuilt_accounts`` would add, remove and overwrite."""
    compared_fields = struct(
        "nombre", "tipo", col("saldo_final").cast(TOTAL).alias("saldo")
    )
    old_df = accounts.filter(col("cuenta_id") < FIRST_ONLINE_ACCOUNT).select(
        "cuenta_id",
        "cliente_id",
        "estado",
        compared_fields.alias("old"),
        col("saldo_final").alias("old_saldo"),
    )
    new_df = rebuilt_accounts.select(
        "cuenta_id", compared_fields.alias("new"), col("saldo_final").alias("new_saldo")
    )
    change_type = (
        when(isnull("old"), "ADDED")
        .when(isnull("new"), "REMOVED")
        .when(expr("old <=> new"), "SAME")
        .otherwise("CHANGED")
    )
    return old_df.join(new_df, "cuenta_id", "full").select(
        "cuenta_id",
        change_type.alias("change"),
        "old_saldo",
        "new_saldo",
        (null_to_zero("new_saldo") - null_to_zero("old_saldo"))
        .cast(TOTAL)
        .alias("difference"),
        expr("cliente_id IS NOT NULL OR coalesce(estado, 'ACTIVA') <> 'ACTIVA'").alias(
            "loses_online_data"
        ),
    )
