"""DuckDB reference query for the ``mirror`` job, computed from the raw lines of wide-format load files."""

from loadweave.plans.exports_sql import PARSED_CTES
from loadweave.plans.loads_sql import HOURLY_CTES

LOADS_WITH_TOTALS = f"""
WITH {PARSED_CTES}, meter_readings AS (FROM parsed), {HOURLY_CTES}
SELECT meter_id, hour_ts, load_kw, n_readings, load_total_kw FROM hourly JOIN totals USING (hour_ts)"""
