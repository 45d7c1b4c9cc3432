"""What workers did and earned: shifts for payroll, and payouts against agreed hourly rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.functions import minutes_between
from ordertrail.operators.intervals import with_merged_start
from ordertrail.operators.rollups import MONEY

#: Descriptions of payments for hours on the clock; tips and bonuses are not hourly pay.
HOURLY_PAY = ("Payout", "Payout reversal")

TIMESHEETS_SQL = """
WITH worked AS (
    SELECT pro_sfid, clock_in_ts, clock_out_ts, date_diff('minute', clock_in_ts, clock_out_ts) AS minutes
    FROM (SELECT DISTINCT * FROM job_slot)
    WHERE pro_sfid IS NOT NULL AND date_diff('minute', clock_in_ts, clock_out_ts) > 0
), marked AS (
    SELECT *, coalesce(clock_in_ts > max(clock_out_ts) OVER (
        PARTITION BY pro_sfid ORDER BY clock_in_ts, clock_out_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS begins
    FROM worked
), numbered AS (
    SELECT *, sum(begins::int) OVER (
        PARTITION BY pro_sfid ORDER BY clock_in_ts, clock_out_ts ROWS UNBOUNDED PRECEDING
    ) AS shift
    FROM marked
)
SELECT pro_sfid, min(clock_in_ts) AS shift_start_ts, max(clock_out_ts) AS shift_end_ts, count(*) AS slots,
    date_diff('minute', min(clock_in_ts), max(clock_out_ts)) AS shift_minutes,
    sum(minutes)::bigint AS clocked_minutes,
    sum(minutes)::bigint - date_diff('minute', min(clock_in_ts), max(clock_out_ts)) AS double_minutes
FROM numbered GROUP BY pro_sfid, shift
"""

PAYOUT_CHECK_SQL = """
WITH slot AS (
    SELECT *, date_diff('minute', clock_in_ts, clock_out_ts) AS minutes_worked, row_number() OVER () AS id
    FROM (SELECT DISTINCT * FROM job_slot) WHERE pro_sfid IS NOT NULL
), line AS (
    SELECT DISTINCT order_product_sfid, start_market_code FROM order_product
    QUALIFY rank() OVER (PARTITION BY order_product_sfid ORDER BY system_updated_ts DESC) = 1
), rate AS (
    SELECT s.id, r.hourly_rate
    FROM slot s JOIN line l USING (order_product_sfid) JOIN (SELECT DISTINCT * FROM pay_rate) r
    ON r.market_code = l.start_market_code AND r.qualification_level = s.minimum_qualification_level
        AND r.valid_from <= s.clock_in_ts AND (r.valid_to IS NULL OR s.clock_in_ts < r.valid_to)
    QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY r.valid_from DESC) = 1
), paid AS (
    SELECT job_slot_sfid, sum(amount) AS amount FROM (SELECT DISTINCT * FROM payment_txn)
    WHERE processed_ts IS NOT NULL AND description IN ('Payout', 'Payout reversal') GROUP BY 1
), amounts AS (
    SELECT s.job_slot_sfid, s.pro_sfid, s.minutes_worked, r.hourly_rate,
        CASE WHEN s.minutes_worked >= 0
            THEN ((s.minutes_worked * (r.hourly_rate * 100)::bigint * 2 + 60) // 120)::decimal(38, 2) / 100 END::decimal(38, 2) AS expected_amount,
        coalesce(p.amount, 0)::decimal(38, 2) AS paid_amount
    FROM slot s LEFT JOIN rate r USING (id) LEFT JOIN paid p USING (job_slot_sfid)
)
SELECT *, paid_amount - expected_amount AS difference,
    CASE sign(paid_amount - expected_amount) WHEN 1 THEN 'OVER' WHEN -1 THEN 'UNDER' WHEN 0 THEN 'EVEN' END AS payment_flag
FROM amounts
"""

PEAK_CREW_SQL = """
WITH line AS (
    SELECT DISTINCT order_product_sfid, start_market_code FROM order_product
    QUALIFY rank() OVER (PARTITION BY order_product_sfid ORDER BY system_updated_ts DESC) = 1
), piece AS (
    SELECT DISTINCT start_market_code, pro_sfid, d::date AS work_date,
        greatest(clock_in_ts, d) AS from_ts, least(clock_out_ts, d + INTERVAL 1 DAY) AS to_ts
    FROM (
        SELECT *, unnest(generate_series(date_trunc('day', clock_in_ts), clock_out_ts, INTERVAL 1 DAY)) AS d
        FROM job_slot LEFT JOIN line USING (order_product_sfid)
        WHERE pro_sfid IS NOT NULL AND clock_out_ts > clock_in_ts
    ) WHERE d < clock_out_ts
), crew AS (
    SELECT m.start_market_code, m.work_date, m.from_ts, count(DISTINCT p.pro_sfid) AS n
    FROM (SELECT DISTINCT start_market_code, work_date, from_ts FROM piece) m JOIN piece p
    ON m.start_market_code IS NOT DISTINCT FROM p.start_market_code AND m.work_date = p.work_date
        AND p.from_ts <= m.from_ts AND m.from_ts < p.to_ts
    GROUP BY ALL
), peak AS (
    SELECT start_market_code, work_date, n AS peak_workers, from_ts AS peak_start_ts FROM crew
    QUALIFY row_number() OVER (PARTITION BY start_market_code, work_date ORDER BY n DESC, from_ts) = 1
)
SELECT k.start_market_code, k.work_date, w.workers, peak_workers, peak_start_ts
FROM peak k JOIN (
    SELECT start_market_code, work_date, count(DISTINCT pro_sfid) AS workers FROM piece GROUP BY ALL
) w ON k.work_date = w.work_date AND k.start_market_code IS NOT DISTINCT FROM w.start_market_code
"""


def worker_timesheets(job_slot: DataFrame) -> DataFrame:
    """Each worker's clocked slots merged into shifts, with the minutes clocked more than once.

    Slots that overlap or touch are one shift. Slots without a worker or without positive minutes
    do not count; a repeated row counts once.
    """
    worked = (
        job_slot.distinct()
        .select("pro_sfid", "clock_in_ts", "clock_out_ts", minutes_between("clock_in_ts", "clock_out_ts").alias("minutes"))
        .filter(F.col("pro_sfid").isNotNull() & (F.col("minutes") > 0))
    )
    shifts = with_merged_start(worked, "pro_sfid", "clock_in_ts", "clock_out_ts", "shift_start_ts")
    shift_minutes = minutes_between("shift_start_ts", "shift_end_ts")
    return (
        shifts.groupBy("pro_sfid", "shift_start_ts")
        .agg(
            F.max("clock_out_ts").alias("shift_end_ts"),
            F.count(F.lit(1)).alias("slots"),
            F.sum("minutes").alias("clocked_minutes"),
        )
        .select(
            "pro_sfid", "shift_start_ts", "shift_end_ts", "slots",
            shift_minutes.alias("shift_minutes"),
            "clocked_minutes",
            (F.col("clocked_minutes") - shift_minutes).alias("double_minutes"),
        )
    )


def rate_periods(pay_rate: DataFrame) -> DataFrame:
    """One row per market and level with its rates, latest first.

    With all periods of a pair in one row, a slot meets one row and picks its period there; a join
    by time would first pair each slot with every period.
    """
    period = F.struct("valid_from", "valid_to", "hourly_rate")
    periods = F.sort_array(F.collect_set(period), asc=False)
    return pay_rate.groupBy("market_code", "qualification_level").agg(periods.alias("periods"))


def payout_rate_check(
    job_slot: DataFrame, order_product: DataFrame, payment_txn: DataFrame, pay_rate: DataFrame
) -> DataFrame:
    """What each worker was paid per slot against minutes worked at the rate agreed at clock-in.

    The rate is that of the line's start market and the slot's required level. Where periods
    overlap the latest one counts, even if it has no rate.
    """
    slots = job_slot.filter(F.col("pro_sfid").isNotNull()).distinct()
    markets = order_product.groupBy("order_product_sfid").agg(
        F.max_by("start_market_code", "system_updated_ts").alias("market_code")
    )
    paid = (
        payment_txn.filter(F.col("processed_ts").isNotNull() & F.col("description").isin(*HOURLY_PAY))
        .distinct()
        .groupBy("job_slot_sfid")
        .agg(F.sum("amount").alias("paid"))
    )
    rated = (
        slots.withColumnRenamed("minimum_qualification_level", "qualification_level")
        .join(markets, "order_product_sfid", "left")
        .join(rate_periods(pay_rate), ["market_code", "qualification_level"], "left")
        .join(paid, "job_slot_sfid", "left")
    )
    clock_in = F.col("clock_in_ts")
    valid = F.filter("periods", lambda p: (p.valid_from <= clock_in) & (p.valid_to.isNull() | (clock_in < p.valid_to)))
    amounts = rated.select(
        "job_slot_sfid",
        "pro_sfid",
        minutes_between("clock_in_ts", "clock_out_ts").alias("minutes_worked"),
        F.get(valid, 0).hourly_rate.alias("hourly_rate"),
        F.coalesce("paid", F.lit(0)).cast(MONEY).alias("paid_amount"),
    )
    minutes = F.col("minutes_worked")
    expected = F.round(minutes.cast("decimal(12,0)") * F.col("hourly_rate") / 60, 2).cast(MONEY)
    difference = F.col("paid_amount") - F.col("expected_amount")
    return amounts.withColumn("expected_amount", F.when(minutes >= 0, expected)).select(
        "job_slot_sfid", "pro_sfid", "minutes_worked", "hourly_rate", "expected_amount", "paid_amount",
        difference.cast(MONEY).alias("difference"),
        F.when(difference > 0, "OVER").when(difference < 0, "UNDER").when(difference == 0, "EVEN").alias("payment_flag"),
    )


def market_peak_crew(job_slot: DataFrame, order_product: DataFrame) -> DataFrame:
    """Per start market and day, how many workers were on the clock, at most at once, and from when.

    A worker on several overlapping slots of a market counts once. Slots without a market are a
    group of their own.
    """
    markets = order_product.groupBy("order_product_sfid").agg(
        F.max_by("start_market_code", "system_updated_ts").alias("start_market_code")
    )
    clocked = job_slot.filter(F.col("pro_sfid").isNotNull() & (F.col("clock_out_ts") > F.col("clock_in_ts")))
    slots = clocked.select("order_product_sfid", "pro_sfid", "clock_in_ts", "clock_out_ts").join(markets, "order_product_sfid", "left")
    # One text for market and worker that is never null; worker ids have no line feeds.
    who = F.concat("pro_sfid", F.lit("\n"), F.coalesce(F.concat(F.lit("="), "start_market_code"), F.lit("")))
    times = slots.select("start_market_code", "pro_sfid", who.alias("who"), "clock_in_ts", "clock_out_ts").distinct()
    present = with_merged_start(times, "who", "clock_in_ts", "clock_out_ts", "from_ts")
    present = present.groupBy("start_market_code", "pro_sfid", "from_ts").agg(F.max("clock_out_ts").alias("to_ts"))

    one_day = F.expr("INTERVAL 1 DAY")
    last_day = F.to_date(F.col("to_ts") - F.expr("INTERVAL 1 MICROSECOND"))
    days = present.withColumn("work_date", F.explode(F.sequence(F.to_date("from_ts"), last_day, one_day)))
    midnight = F.col("work_date").cast("timestamp_ntz")
    comes = F.struct(F.greatest("from_ts", midnight).alias("moment"), F.lit(1).alias("change"))
    leaves = F.struct(F.least("to_ts", midnight + one_day).alias("moment"), F.lit(-1).alias("change"))
    day = ["start_market_code", "work_date"]
    moments = days.select(*day, F.explode(F.array(comes, leaves)).alias("m")).groupBy(*day, "m.moment").agg(F.sum("m.change").alias("change"))
    so_far = Window.partitionBy(*day).orderBy("moment")
    crews = moments.withColumn("crew", F.sum("change").over(so_far))
    most = F.max("crew").over(Window.partitionBy(*day))
    peaks = crews.withColumn("most", most).groupBy(*day).agg(
        F.max("most").alias("peak_workers"), F.min(F.when(F.col("crew") == F.col("most"), F.col("moment"))).alias("peak_start_ts")
    )
    workers = days.groupBy(*day).agg(F.count_distinct("pro_sfid").alias("workers"))
    same = workers["start_market_code"].eqNullSafe(peaks["start_market_code"]) & (workers["work_date"] == peaks["work_date"])
    return workers.join(peaks, same).select(
        workers["start_market_code"], workers["work_date"], "workers", "peak_workers", "peak_start_ts"
    )
