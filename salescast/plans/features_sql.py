"""DuckDB SQL for the feature tables, run against the input tables."""

from salescast.operators.series import FEATURES
from salescast.plans.extracts_sql import RENAMED_WAREHOUSE_LINES
from salescast.plans.marts_sql import COUNTY_POPULATION, finite

COUNTY_WINDOW = "WINDOW timeline AS (PARTITION BY county ORDER BY ds)"

HISTORY_EXPRESSIONS = ", ".join(
    [f"lag(y, {k}) OVER timeline AS y_lag_{k}" for k in (1, 7, 14, 30)]
    + [
        f"{function}(y) OVER (timeline ROWS {n - 1} PRECEDING) AS y_rolling_{name}_{n}"
        for n in (7, 14, 30)
        for name, function in (("mean", "avg"), ("std", "stddev_samp"))
    ]
)


def exact_sum_sql(column: str) -> str:
    return f"coalesce(sum(({finite(column)})::decimal(30, 8)), 0)::double"


def cutoff_date_sql(table: str, date_col: str = "ds") -> str:
    """Return SQL for the interpolated 0.8 quantile of a date column, rounded down to a whole day."""
    quantile = f"quantile_cont({date_col} - DATE '1970-01-01', 0.8)"
    return f"(SELECT DATE '1970-01-01' + floor({quantile} + 1e-9)::int FROM {table})"


def _daily_sales_sql(sales: str, county_col: str = "county_name") -> str:
    return f"""
    SELECT ordered_on AS ds, {county_col} AS county, {exact_sum_sql("sales_dollars")} AS y,
           {exact_sum_sql("sales_bottles")} AS bottles, {exact_sum_sql("sales_liters")} AS liters,
           count(invoice_id) AS transactions
    FROM {sales}
    WHERE year(ordered_on) IN (2024, 2025) AND {county_col} IS NOT NULL
    GROUP BY ALL"""


def calendar_features_sql(date_col: str) -> str:
    return f"""
           year({date_col})::int AS year, month({date_col})::int AS month, day({date_col})::int AS day,
           (isodow({date_col}) - 1)::int AS dayofweek, dayofyear({date_col})::int AS dayofyear,
           weekofyear({date_col})::int AS weekofyear, (isodow({date_col}) > 5)::int AS is_weekend,
           (day({date_col}) = 1)::int AS is_month_start, (day({date_col} + 1) = 1)::int AS is_month_end,
           (day({date_col}) = 1 AND month({date_col}) % 3 = 1)::int AS is_quarter_start,
           (day({date_col} + 1) = 1 AND month({date_col}) % 3 = 0)::int AS is_quarter_end"""


DAILY_SERIES = _daily_sales_sql(f"({RENAMED_WAREHOUSE_LINES})")

# Defines two CTEs: ``usable`` holds the training table rows, and ``split_rows`` adds the train/validation split.
WITH_SPLIT_ROWS = f"""
    WITH usable AS (
        SELECT *, {calendar_features_sql("ds")}, {HISTORY_EXPRESSIONS},
               lead(ds, 30) OVER timeline AS target_ds, lead(y, 30) OVER timeline AS target_y
        FROM ({DAILY_SERIES})
        {COUNTY_WINDOW}
        QUALIFY row_number() OVER timeline BETWEEN 31 AND count(*) OVER (PARTITION BY county) - 30
    ), split_rows AS (
        SELECT *, if(ds <= cutoff_date, 'train', 'validation') AS split
        FROM (SELECT *, {cutoff_date_sql("usable")} AS cutoff_date FROM usable)
    )"""

SUPERVISED_ROWS = f"{WITH_SPLIT_ROWS} SELECT * EXCLUDE (target_ds) FROM usable"

SAME_DAY_ROWS = f"""
    SELECT *, {calendar_features_sql("ds")}, {HISTORY_EXPRESSIONS}
    FROM ({_daily_sales_sql("invoice_lines")})
    {COUNTY_WINDOW}
    QUALIFY row_number() OVER timeline > 30"""

GAP_FILLED_SERIES = f"""
    WITH daily AS ({DAILY_SERIES}), days AS (
        SELECT county, unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::date AS ds FROM daily GROUP BY county
    )
    SELECT county, ds, coalesce(y, 0) AS y, daily.y IS NULL AS is_filled FROM days LEFT JOIN daily USING (county, ds)"""

CALENDAR_DAY_FEATURES = f"SELECT *, {HISTORY_EXPRESSIONS}, lead(y, 30) OVER timeline AS target_y FROM ({GAP_FILLED_SERIES}) {COUNTY_WINDOW}"

HOLIDAY_FEATURES = f"""
    SELECT county, ds, y, quarter(ds)::int AS quarter, (isodow(ds) - 1)::int AS dayofweek,
           (count(holiday_name) > 0)::int AS is_holiday, count(DISTINCT holiday_name)::int AS holiday_count
    FROM ({DAILY_SERIES}) LEFT JOIN holiday_calendar ON holiday_date = ds
    GROUP BY ALL"""

GROWTH_RATES = f"""
    SELECT *, {", ".join(f"y / nullif(lag(y, {k}) OVER timeline, 0) - 1 AS growth_{k}" for k in (1, 7, 14, 30))}
    FROM (SELECT county, ds, round(y::decimal(30, 8), 2)::double AS y FROM ({DAILY_SERIES}))
    {COUNTY_WINDOW}"""

WEEKLY_DECOMPOSITION = f"""
    WITH smoothed AS (
        SELECT county, ds, y, isodow(ds) AS weekday,
               CASE WHEN count(*) OVER week = 7 THEN avg(y) OVER week END AS trend
        FROM ({GAP_FILLED_SERIES})
        WINDOW week AS (PARTITION BY county ORDER BY ds ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
    ), seasons AS (
        SELECT county, weekday, avg(y - trend) - avg(avg(y - trend)) OVER (PARTITION BY county) AS seasonal
        FROM smoothed
        GROUP BY county, weekday
        QUALIFY sum(count(*)) OVER (PARTITION BY county) >= 13
    )
    SELECT county, ds, y, trend, seasonal, y - trend - seasonal AS residual
    FROM smoothed LEFT JOIN seasons USING (county, weekday)"""

COUNTY_STATISTICS = f"""{WITH_SPLIT_ROWS}
    SELECT county, ds, split, y, coalesce(n, 0) AS county_rows, county_mean, county_std, county_min, county_max
    FROM split_rows
    LEFT JOIN (
        SELECT county, count(*) AS n, avg(y) AS county_mean, stddev_samp(y) AS county_std,
               min(y) AS county_min, max(y) AS county_max
        FROM split_rows
        WHERE split = 'train'
        GROUP BY county
    ) USING (county)"""

GEOGRAPHIC_FEATURES = f"""
    WITH chosen AS ({COUNTY_POPULATION})
    SELECT d.county AS county_fips_code, ds, y, this.population,
           this.population / nullif(prior.population, 0) - 1 AS population_growth,
           CASE WHEN this.population > 0 THEN 1000 * y / this.population END AS y_per_1000
    FROM ({_daily_sales_sql("invoice_lines", "county_fips_code")}) d
    LEFT JOIN chosen this ON this.county_fips_code = d.county AND this.year = year(ds)
    LEFT JOIN chosen prior ON prior.county_fips_code = d.county AND prior.year = year(ds) - 1"""

DESIGN_MATRIX = f"""{WITH_SPLIT_ROWS}
    SELECT county, ds, split, unnest(range(21))::int AS slot, unnest({list(FEATURES)}) AS feature,
           unnest([{", ".join(FEATURES)}]::double[]) AS feature_value, target_y
    FROM split_rows
    UNION ALL
    SELECT county, ds, split, slot::int, 'county_' || county, 1, target_y
    FROM split_rows
    JOIN (
        SELECT county, 20 + row_number() OVER (ORDER BY county) AS slot
        FROM split_rows
        WHERE split = 'train'
        GROUP BY county
    ) USING (county)"""

ONE_HOT_SLOTS = f"""
    WITH dated AS (
        SELECT * FROM invoice_lines WHERE year(ordered_on) IN (2024, 2025)
    ), lines AS (
        SELECT *, if(ordered_on <= {cutoff_date_sql("dated", "ordered_on")}, 'train', 'validation') AS split FROM dated
    ), products AS (
        SELECT im_desc, (row_number() OVER (ORDER BY im_desc) - 1)::int AS product_slot
        FROM lines WHERE split = 'train' AND im_desc IS NOT NULL GROUP BY im_desc
    ), counties AS (
        SELECT county_name, (row_number() OVER (ORDER BY county_name) - 1)::int AS county_slot
        FROM lines WHERE split = 'train' AND county_name IS NOT NULL GROUP BY county_name
    )
    SELECT id, split, product_slot, (SELECT count(*)::int FROM products) AS product_width,
           county_slot, (SELECT count(*)::int FROM counties) AS county_width
    FROM lines LEFT JOIN products USING (im_desc) LEFT JOIN counties USING (county_name)"""

LINE_FEATURES = f"""
    SELECT id, liters * indicator AS liters_in_category, bottles * indicator AS bottles_in_category,
           liters * liters AS liters_squared, bottles * bottles AS bottles_squared,
           ((liters > 30) IS TRUE)::int AS is_high_volume, ((bottles > 50) IS TRUE)::int AS is_many_bottles,
           CASE WHEN dollars > -1 THEN ln(1 + dollars) END AS log_dollars,
           CASE WHEN dollars > -1 THEN dollars END AS restored_dollars
    FROM (
        SELECT id, ((category_name = 'PLAIN VODKA') IS TRUE)::int AS indicator, {finite("sales_liters")} AS liters,
               {finite("sales_bottles")} AS bottles, {finite("sales_dollars")} AS dollars
        FROM invoice_lines
    )"""
