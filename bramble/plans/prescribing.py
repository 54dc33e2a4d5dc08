"""Prescribing cost roll-ups over raw monthly CSV lines (``rx_lines``).

:func:`rx_load` writes the typed table and a quarantine of malformed lines;
the reports (cost per period, top practices overall and per period, cost
quantiles) read the same parse. Money is summed as exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bramble.operators.iterate import materialize
from bramble.operators.topk import top_k, top_k_per_group
from bramble.session import work_dir
from bramble.sources.prescriptions import RX_COLUMNS, good_rx_rows, check_rx_lines, quarantined_rx_lines
from bramble.sources.sinks import write_table
from bramble.sources.tables import read_table


def prescriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the good prescribing lines (lazy, not written)."""
    return good_rx_rows(check_rx_lines(read_table(spark, tables_dir, "rx_lines")))


def rx_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every line once; write ``prescriptions`` and ``quarantine`` tables.

    The checked lines are written once and both outputs are split from that
    copy, so the raw text is parsed a single time. Returns the typed table.
    """
    out = out_dir or work_dir(spark, "rx-load")
    checked = check_rx_lines(read_table(spark, tables_dir, "rx_lines"))
    write_table(checked.where(F.col("problem").isNull() | (F.col("problem") != "header")), f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    write_table(quarantined_rx_lines(checked), f"{out}/quarantine")
    write_table(good_rx_rows(checked), f"{out}/prescriptions")
    return spark.read.parquet(f"{out}/prescriptions").select(*RX_COLUMNS)


def rx_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected prescribing lines (headers excluded) with the reason."""
    out = out_dir or work_dir(spark, "rx-load")
    rx_load(spark, tables_dir, out)
    return spark.read.parquet(f"{out}/quarantine")


def cost_by_period(rows: DataFrame) -> DataFrame:
    """``(period, total_nic, n_rows)`` with an exact decimal sum."""
    return rows.groupBy("period").agg(
        F.sum("nic").cast("decimal(38,2)").alias("total_nic"), F.count(F.lit(1)).alias("n_rows")
    )


def rx_cost_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_by_period(prescriptions(spark, tables_dir))


def rx_top_practices(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` practices with the largest total cost; ties by practice."""
    totals = prescriptions(spark, tables_dir).groupBy("practice").agg(
        F.sum("nic").cast("decimal(38,2)").alias("total_nic")
    )
    return top_k(totals, [F.desc("total_nic"), F.asc("practice")], k).select(
        F.col("rank").cast("int"), "practice", "total_nic"
    )


def rx_top_practices_per_period(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each period, the ``k`` practices with the largest cost."""
    totals = prescriptions(spark, tables_dir).groupBy("period", "practice").agg(
        F.sum("nic").cast("decimal(38,2)").alias("total_nic")
    )
    ranked = top_k_per_group(totals, ["period"], [F.desc("total_nic"), F.asc("practice")], k)
    return ranked.select("period", F.col("rank").cast("int"), "practice", "total_nic")


def approx_cost_quantiles_by_period(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of cost per period.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, with
    rank error at most ``n / accuracy``; no group's rows are sorted in one task.
    """
    rows = prescriptions(spark, tables_dir)
    q = F.percentile_approx(F.col("nic").cast("double"), [0.5, 0.9], accuracy)
    return rows.groupBy("period").agg(q.alias("_q")).select(
        "period", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def excess_cost(rows: DataFrame) -> DataFrame:
    """``(practice, total_nic, excess)``: spending above the usual price of each product.

    A product's usual price in a period is the median of what the practices
    paid per unit, each practice counting once. Rows are first summed per
    practice, product and period; what is gathered per product and period then
    has one entry for each practice, however many lines one of them fills.
    """
    paid = (
        rows.groupBy("bnf_code", "period", "practice")
        .agg(F.sum("nic").cast("decimal(38,2)").alias("cost"), F.sum(F.col("quantity").cast("long")).alias("amount"))
        .where(F.col("amount") > 0)
        .withColumn("price", F.col("cost").cast("double") / F.col("amount"))
    )
    usual = paid.groupBy("bnf_code", "period").agg(
        F.median("price").alias("usual"), F.collect_list(F.struct("practice", "cost", "amount")).alias("paid")
    )
    each = usual.select("usual", F.inline("paid"))
    above = F.greatest(F.col("cost").cast("double") - F.col("usual") * F.col("amount"), F.lit(0.0))
    return each.groupBy("practice").agg(F.sum("cost").cast("decimal(38,2)").alias("total_nic"), F.sum(above).alias("excess"))


def rx_excess_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each practice paid above the median unit price of every product and period."""
    return excess_cost(prescriptions(spark, tables_dir))


def _in_months(rows: DataFrame) -> DataFrame:
    """Rows whose period is a calendar month, with its number ``month``."""
    dated = rows.where(F.col("period").rlike("^[0-9]{4}(0[1-9]|1[0-2])$"))
    return dated.withColumn("month", F.substring("period", 1, 4).cast("int") * 12 + F.substring("period", 5, 2).cast("int"))


def practice_trend(rows: DataFrame) -> DataFrame:
    """Monthly totals per practice, their sum over twelve months and the change on a year before.

    The windows run over month numbers, so months without rows count as such.
    """
    monthly = _in_months(rows).groupBy("practice", "period", "month").agg(F.sum("nic").cast("decimal(38,2)").alias("total_nic"))
    of_practice = Window.partitionBy("practice").orderBy("month")
    before = F.sum("total_nic").over(of_practice.rangeBetween(-12, -12)).cast("decimal(38,2)")
    return monthly.select(
        "practice", "period", "total_nic",
        F.sum("total_nic").over(of_practice.rangeBetween(-11, 0)).cast("decimal(38,2)").alias("last12_nic"),
        before.alias("year_ago_nic"),
    ).withColumn(
        "change",
        F.when(F.col("year_ago_nic") != 0, (F.col("total_nic") - F.col("year_ago_nic")).cast("double") / F.col("year_ago_nic").cast("double")),
    )


def rx_practice_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every practice's spending by month, over the last twelve months and against the year before."""
    return practice_trend(prescriptions(spark, tables_dir))


def cost_drivers(rows: DataFrame) -> DataFrame:
    """Each product's cost in a year and the year before, and the cost at the earlier price.

    Every year's totals count twice: as that year's, and as those before the
    next year. Years without any good row before or after them are left out.
    """
    yearly = _in_months(rows).groupBy(F.floor((F.col("month") - 1) / 12).cast("int").alias("year"), "bnf_code").agg(
        F.sum("nic").cast("decimal(38,2)").alias("nic"), F.sum(F.col("quantity").cast("long")).alias("units")
    )
    yearly = materialize(yearly, "yearly-products")
    years = yearly.select("year").distinct()
    known = years.join(years.select((F.col("year") + 1).alias("year")), "year")
    none, no_units = F.lit(0).cast("decimal(38,2)"), F.lit(0).cast("long")
    now = yearly.select("year", "bnf_code", "nic", "units", none.alias("old_nic"), no_units.alias("old_units"))
    then = yearly.select(F.col("year") + 1, "bnf_code", none, no_units, "nic", "units")
    both = now.union(then).groupBy("year", "bnf_code").agg(*[F.sum(c).alias(c) for c in ("nic", "units", "old_nic", "old_units")])
    at_old_price = F.col("old_nic").cast("double") / F.col("old_units") * F.col("units")
    return both.join(known, "year").select(
        "year", "bnf_code",
        F.col("old_nic").cast("decimal(38,2)").alias("previous_cost"),
        F.col("nic").cast("decimal(38,2)").alias("cost"),
        F.when((F.col("units") > 0) & (F.col("old_units") > 0), at_old_price).alias("cost_at_old_price"),
    )


def rx_cost_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why spending on each product changed from year to year: volume, price, or products that came and went."""
    return cost_drivers(prescriptions(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

RX_LOAD_SQL = r"""
WITH a AS (SELECT regexp_replace(line, '[^\x00-\x7F]', '', 'g') AS l FROM rx_lines),
p AS (SELECT string_split(l, ',') AS f FROM a WHERE l <> 'SHA,PCT,PRACTICE,BNF CODE,BNF NAME,ITEMS,NIC,ACT COST,QUANTITY,PERIOD'),
t AS (
  SELECT trim(f[1]) AS sha, trim(f[2]) AS pct, trim(f[3]) AS practice, trim(f[4]) AS bnf_code,
         trim(f[5]) AS bnf_name, trim(f[6]) AS items, trim(f[7]) AS nic, trim(f[8]) AS act_cost,
         trim(f[9]) AS quantity, trim(f[10]) AS period
  FROM p WHERE len(f) = 10
)
SELECT sha, pct, practice, bnf_code, bnf_name, CAST(items AS INTEGER) AS items,
       CAST(nic AS DECIMAL(18,2)) AS nic, CAST(act_cost AS DECIMAL(18,2)) AS act_cost,
       CAST(quantity AS INTEGER) AS quantity, period
FROM t
WHERE sha <> '' AND pct <> '' AND practice <> '' AND bnf_code <> '' AND bnf_name <> '' AND period <> ''
  AND regexp_full_match(items, '[+-]?[0-9]+') AND regexp_full_match(quantity, '[+-]?[0-9]+')
  AND regexp_full_match(nic, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  AND regexp_full_match(act_cost, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
"""

RX_COST_BY_PERIOD_SQL = f"""
WITH g AS ({RX_LOAD_SQL})
SELECT period, CAST(sum(nic) AS DECIMAL(38,2)) AS total_nic, count(*) AS n_rows FROM g GROUP BY period
"""

RX_TOP_PRACTICES_SQL = f"""
WITH g AS ({RX_LOAD_SQL}), t AS (SELECT practice, sum(nic) AS total_nic FROM g GROUP BY practice)
SELECT CAST(row_number() OVER (ORDER BY total_nic DESC, practice) AS INTEGER) AS rank, practice,
       CAST(total_nic AS DECIMAL(38,2)) AS total_nic
FROM t QUALIFY rank <= 5
"""

RX_TOP_PRACTICES_PER_PERIOD_SQL = f"""
WITH g AS ({RX_LOAD_SQL}), t AS (SELECT period, practice, sum(nic) AS total_nic FROM g GROUP BY period, practice)
SELECT period, CAST(row_number() OVER (PARTITION BY period ORDER BY total_nic DESC, practice) AS INTEGER) AS rank,
       practice, CAST(total_nic AS DECIMAL(38,2)) AS total_nic
FROM t QUALIFY rank <= 5
"""

RX_EXCESS_COST_SQL = f"""
WITH g AS ({RX_LOAD_SQL}),
p AS (SELECT bnf_code, period, practice, sum(nic) AS cost, sum(quantity) AS amount FROM g GROUP BY ALL HAVING sum(quantity) > 0),
u AS (SELECT bnf_code, period, median(CAST(cost AS DOUBLE) / CAST(amount AS DOUBLE)) AS usual FROM p GROUP BY ALL)
SELECT practice, CAST(sum(cost) AS DECIMAL(38,2)) AS total_nic,
       sum(greatest(CAST(cost AS DOUBLE) - usual * CAST(amount AS DOUBLE), 0)) AS excess
FROM p JOIN u USING (bnf_code, period) GROUP BY practice
"""

_MONTHS_SQL = f"""
SELECT *, CAST(substr(period, 1, 4) AS INTEGER) AS year,
       CAST(substr(period, 1, 4) AS INTEGER) * 12 + CAST(substr(period, 5, 2) AS INTEGER) AS month
FROM ({RX_LOAD_SQL}) WHERE regexp_full_match(period, '[0-9]{{4}}(0[1-9]|1[0-2])')
"""

RX_PRACTICE_TREND_SQL = f"""
WITH m AS (SELECT practice, period, month, sum(nic) AS total FROM ({_MONTHS_SQL}) GROUP BY ALL)
SELECT a.practice, a.period, CAST(a.total AS DECIMAL(38,2)) AS total_nic,
       CAST((SELECT sum(b.total) FROM m b WHERE b.practice = a.practice AND b.month BETWEEN a.month - 11 AND a.month) AS DECIMAL(38,2)) AS last12_nic,
       CAST(y.total AS DECIMAL(38,2)) AS year_ago_nic,
       CASE WHEN y.total <> 0 THEN CAST(a.total - y.total AS DOUBLE) / CAST(y.total AS DOUBLE) END AS change
FROM m a LEFT JOIN m y ON y.practice = a.practice AND y.month = a.month - 12
"""

RX_COST_DRIVERS_SQL = f"""
WITH y AS (SELECT year, bnf_code, sum(nic) AS nic, sum(quantity) AS units FROM ({_MONTHS_SQL}) GROUP BY ALL),
k AS (SELECT DISTINCT a.year, p.bnf_code FROM y a JOIN y b ON b.year = a.year - 1 JOIN y p ON p.year IN (a.year, a.year - 1))
SELECT k.year, k.bnf_code, CAST(coalesce(o.nic, 0) AS DECIMAL(38,2)) AS previous_cost, CAST(coalesce(n.nic, 0) AS DECIMAL(38,2)) AS cost,
       CASE WHEN n.units > 0 AND o.units > 0 THEN CAST(o.nic AS DOUBLE) / CAST(o.units AS DOUBLE) * CAST(n.units AS DOUBLE) END AS cost_at_old_price
FROM k LEFT JOIN y n ON n.year = k.year AND n.bnf_code = k.bnf_code LEFT JOIN y o ON o.year = k.year - 1 AND o.bnf_code = k.bnf_code
"""
