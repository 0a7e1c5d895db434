"""Independent SQL statements of what the catalog queries return.

Each constant is one DuckDB statement over views named after the tables
(``daily_reports``, ``countries``, ``run_requests``). They restate the rules in
plain SQL, without any of the library's code, so tests can compare a Spark
result with a second, separately written computation. Reference days default
to ``current_date``, like the jobs.
"""

from __future__ import annotations

from panelflow.plans.catalog import MILESTONES, REPLAY_CUTOFFS, REVISION_CUTOFF

# The field texts that mean "no value" in the feed, matched exactly.
_TOKENS = (
    "('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', "
    "'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"
)
_NUMBER = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
_TEXT = ("iso_code", "continent", "location", "date", "new_cases", "new_deaths", "total_cases",
         "total_deaths", "people_vaccinated", "people_fully_vaccinated", "population")
_MEASURES = ("new_cases", "new_deaths", "total_cases", "total_deaths", "people_vaccinated",
             "people_fully_vaccinated", "population")


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END"


def _num(c: str) -> str:
    v = f"TRY_CAST(NULLIF(regexp_extract({c}, '{_NUMBER}', 1), '') AS DOUBLE)"
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


_SCAN = ", ".join(["line_no", *(f"{_tok(c)} AS {c}" for c in _TEXT), "published_at"])

_DATE = ("CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
         "THEN TRY_STRPTIME(date, '%Y-%m-%d')::DATE END")


def _feed_cte(source: str = "daily_reports") -> str:
    return (f"scan AS (SELECT {_SCAN} FROM {source}), "
            f"feed AS (SELECT * REPLACE ({_DATE} AS date) FROM scan)")


def _panel_cte(measure: str = "new_cases", keys: str = "") -> str:
    return (
        f"panel AS (SELECT {keys}location, date, COALESCE({_num(measure)}, 0.0) AS {measure}, "
        f"{_num('total_cases')} AS total_cases, {_num('people_vaccinated')} AS people_vaccinated, "
        f"{_num('population')} AS population, line_no FROM feed "
        "WHERE location IS NOT NULL AND date IS NOT NULL AND population IS NOT NULL)"
    )


def _metrics_cte(measure: str = "new_cases", keys: str = "") -> str:
    w = f"PARTITION BY {keys}location ORDER BY date, line_no"
    return (
        f"m1 AS (SELECT *, "
        f"AVG(CASE WHEN population <> 0 THEN {measure} / population * 100000 END) "
        f"OVER ({w} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS incidencia_7d, "
        f"CASE WHEN COUNT({measure}) OVER ({w} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) >= 7 "
        f"THEN SUM({measure}) OVER ({w} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS cases_7d "
        f"FROM panel), "
        f"metrics AS (SELECT *, LAG(cases_7d, 7) OVER ({w}) AS cases_7d_prev FROM m1), "
        f"metrics2 AS (SELECT *, CASE WHEN cases_7d_prev <> 0 THEN cases_7d / cases_7d_prev END "
        f"AS factor_crec_7d FROM metrics)"
    )


def _summary_select(keys: str = "") -> str:
    return (
        f"last AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {keys}location "
        f"ORDER BY date DESC, line_no DESC) AS rn FROM metrics2) WHERE rn = 1) "
        f"SELECT {keys}location, strftime(date, '%d/%m/%Y') AS ultima_fecha, "
        f"strftime(date, '%d/%m/%Y') AS fecha_incidencia, "
        f"COALESCE(round_even(incidencia_7d * 1000, 0) / 1000, 0.0) + 0.0 AS incidencia_7, "
        f"strftime(date, '%d/%m/%Y') AS fecha_factor, "
        f"COALESCE(round_even(factor_crec_7d * 100, 0) / 100, 0.0) + 0.0 AS factor_crec_7d, "
        f"COALESCE(trunc(cases_7d)::BIGINT, 0) AS cases_7d, "
        f"COALESCE(trunc(cases_7d_prev)::BIGINT, 0) AS cases_7d_prev FROM last"
    )


def _with(*ctes: str) -> str:
    return "WITH " + ", ".join(ctes) + " "


_BASE = _with(_feed_cte(), _panel_cte(), _metrics_cte())
_DEATH_BASE = _with(_feed_cte(), _panel_cte("new_deaths"), _metrics_cte("new_deaths"))

RAW_FEED_SQL = "SELECT * FROM daily_reports"
SCANNED_FEED_SQL = _with(_feed_cte()) + "SELECT * FROM scan"
INGESTED_FEED_SQL = _with(_feed_cte()) + "SELECT * FROM feed"
CLEAN_PANEL_SQL = _with(_feed_cte(), _panel_cte()) + "SELECT * FROM panel"
INCIDENCE_7D_SQL = _BASE + "SELECT location, date, incidencia_7d, line_no FROM metrics2"
GROWTH_FACTOR_7D_SQL = _BASE + "SELECT location, date, factor_crec_7d, line_no FROM metrics2"
WEEKLY_CASE_TOTALS_SQL = _BASE + "SELECT location, date, cases_7d, cases_7d_prev, line_no FROM metrics2"
PANEL_METRICS_7D_SQL = _BASE + (
    "SELECT location, date, incidencia_7d, cases_7d, cases_7d_prev, factor_crec_7d, line_no FROM metrics2")
HOT_LOCATION_METRICS_SQL = PANEL_METRICS_7D_SQL.replace("daily_reports", "resent_reports")
ROLLING_MEAN_CASES_7D_SQL = _with(_feed_cte(), _panel_cte()) + (
    "SELECT location, date, AVG(new_cases) OVER (PARTITION BY location ORDER BY date, line_no "
    "ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS cases_mean_7, line_no FROM panel")
DEATH_INCIDENCE_7D_SQL = _DEATH_BASE + (
    "SELECT location, date, incidencia_7d AS deaths_incidencia_7d, line_no FROM metrics2")
DEATH_GROWTH_FACTOR_7D_SQL = _DEATH_BASE + (
    "SELECT location, date, factor_crec_7d AS factor_deaths_7d, line_no FROM metrics2")

_LAST_PANEL = ("last AS (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY location "
               "ORDER BY date DESC, line_no DESC) AS rn FROM panel) WHERE rn = 1)")
LATEST_PANEL_ROWS_SQL = _with(_feed_cte(), _panel_cte(), _LAST_PANEL) + "SELECT * FROM last"
LATEST_TOTALS_SQL = _with(_feed_cte(), _panel_cte(), _LAST_PANEL) + (
    "SELECT location, date, total_cases, people_vaccinated FROM last")
METRICS_SUMMARY_SQL = _BASE + ", " + _summary_select()
SUMMARY_REPORT_SQL = (
    "SELECT location, ultima_fecha, fecha_incidencia, fecha_factor, factor_crec_7d FROM ("
    + METRICS_SUMMARY_SQL + ")")
SUMMARY_REPORT_WITH_INCIDENCE_SQL = (
    "SELECT location, ultima_fecha, fecha_incidencia, incidencia_7, fecha_factor, factor_crec_7d FROM ("
    + METRICS_SUMMARY_SQL + ")")
REPORT_BUNDLE_SQL = _with(_feed_cte(), _panel_cte()) + (
    "SELECT 1 AS position, 'incidencia7d' AS name, COUNT(*) AS n_rows FROM panel UNION ALL "
    "SELECT 2, 'factor7d', COUNT(*) FROM panel UNION ALL "
    "SELECT 3, 'resumen', COUNT(DISTINCT location) FROM panel")

# Country summary over the country with the most feed lines (ties: the smallest code).
COUNTRY_SUMMARY_SQL = _with(
    _feed_cte("(SELECT * FROM daily_reports WHERE iso_code = (SELECT iso_code FROM daily_reports "
              "GROUP BY iso_code ORDER BY COUNT(*) DESC, iso_code LIMIT 1))"),
    _panel_cte(), _metrics_cte()) + ", " + _summary_select()

# The summary replayed at the registered cutoff days.
SUMMARY_AS_PUBLISHED_SQL = _with(
    "cutoffs AS (SELECT UNNEST([" + ", ".join(f"DATE '{d}'" for d in REPLAY_CUTOFFS) + "]) AS cutoff)",
    "tagged AS (SELECT c.cutoff, d.* FROM daily_reports d JOIN cutoffs c "
    "ON d.published_at < CAST(c.cutoff + INTERVAL 1 DAY AS TIMESTAMP))",
    _feed_cte("tagged").replace("SELECT line_no,", "SELECT cutoff, line_no,"),
    _panel_cte(keys="cutoff, "), _metrics_cte(keys="cutoff, "),
) + ", " + _summary_select("cutoff, ")

# ---------------------------------------------------------------- checks

_DISTINCT_KEYS = "(SELECT COUNT(*) FROM (SELECT DISTINCT location, date FROM feed))"
_RULES = _with(_feed_cte(), (
    "rules AS (SELECT COUNT(*) AS n, "
    "COUNT(*) FILTER (WHERE location IS NULL OR date IS NULL) AS v_null, "
    f"COUNT(*) FILTER (WHERE COALESCE({_num('population')}, 0) <= 0) AS v_pos, "
    f"COUNT(*) - {_DISTINCT_KEYS} AS v_dup, "
    "COUNT(*) FILTER (WHERE date > current_date) AS v_fut, MAX(date) AS max_date FROM feed)"))


def _check_row(name: str, v: str, max_date: str | None) -> str:
    tail = f", {max_date} AS max_date" if max_date else ", NULL::DATE AS max_date"
    return (f"SELECT '{name}' AS \"check\", ({v}) = 0 AS passed, n::BIGINT AS n_rows, "
            f"({v})::BIGINT AS n_violations{tail} FROM rules")


CHECK_NOT_NULL_KEYS_SQL = _RULES + _check_row("check_not_null", "v_null", None).replace(
    ", NULL::DATE AS max_date", "")
CHECK_POSITIVE_POPULATION_SQL = _RULES + _check_row("check_positive", "v_pos", None).replace(
    ", NULL::DATE AS max_date", "")
CHECK_UNIQUE_KEYS_SQL = _RULES + _check_row("check_unique", "v_dup", None).replace(
    ", NULL::DATE AS max_date", "")
CHECK_NOT_FUTURE_SQL = _RULES + _check_row("check_not_future", "v_fut", "max_date")
CHECK_INPUT_SQL = _RULES + _check_row("check_input", "v_null + v_pos + v_dup + v_fut", "max_date")
CHECK_INPUT_BREAKDOWN_SQL = _RULES + " UNION ALL ".join([
    _check_row("check_not_null", "v_null", None),
    _check_row("check_positive", "v_pos", None),
    _check_row("check_unique", "v_dup", None),
    _check_row("check_not_future", "v_fut", "max_date"),
])
CHECK_INCIDENCE_RANGE_SQL = _BASE + (
    "SELECT 'check_incidence_range' AS \"check\", "
    "COUNT(*) FILTER (WHERE NOT (incidencia_7d BETWEEN 0 AND 2000)) = 0 AS passed, "
    "COUNT(incidencia_7d)::BIGINT AS n_rows, "
    "COUNT(*) FILTER (WHERE NOT (incidencia_7d BETWEEN 0 AND 2000))::BIGINT AS n_violations "
    "FROM metrics2")

# ---------------------------------------------------------------- audits

QUARANTINE_VIOLATIONS_SQL = _with(_feed_cte(), (
    "keyed AS (SELECT *, MIN(line_no) OVER (PARTITION BY location, date) AS first_line FROM feed)")) + " UNION ALL ".join(
    f"SELECT line_no, '{name}' AS \"check\", location, date, population FROM keyed WHERE {rule}" for name, rule in (
        ("check_not_null", "location IS NULL OR date IS NULL"),
        ("check_positive", f"COALESCE({_num('population')}, 0) <= 0"),
        ("check_unique", "line_no > first_line"),
        ("check_not_future", "date > current_date")))

RESTATED_DAYS_SQL = _with(_feed_cte(), (
    f"days AS (SELECT location, date, COUNT(*) AS n_lines, COUNT(DISTINCT {_num('new_cases')}) AS n_values, "
    "MIN(line_no) AS first_line, MAX(line_no) AS last_line FROM feed "
    "WHERE location IS NOT NULL AND date IS NOT NULL GROUP BY location, date HAVING COUNT(*) > 1)"),
    f"cases AS (SELECT line_no, {_num('new_cases')} AS n, published_at FROM feed)") + (
    "SELECT location, date, n_lines, n_values, a.n AS first_cases, b.n AS last_cases, b.n - a.n AS change, "
    "a.published_at AS first_published, b.published_at AS last_published FROM days "
    "JOIN cases a ON a.line_no = first_line JOIN cases b ON b.line_no = last_line")

# Every missing day by itself; days less their number in order are the same within one run.
REPORTING_GAPS_SQL = _with(_feed_cte(), _panel_cte(), (
    "calendar AS (SELECT location, UNNEST(generate_series(MIN(date), MAX(date), INTERVAL 1 DAY))::DATE AS date "
    "FROM panel GROUP BY location)"), (
    "missing AS (SELECT location, date, date - ROW_NUMBER() OVER (PARTITION BY location ORDER BY date)::INTEGER AS run "
    "FROM calendar ANTI JOIN panel USING (location, date))")) + (
    "SELECT location, MIN(date) AS gap_start, MAX(date) AS gap_end, COUNT(*) AS n_days FROM missing GROUP BY location, run")

REGIONAL_COMPARISON_SQL = _BASE + (
    ", daily AS (SELECT m.location, m.date, c.continent, incidencia_7d, round_even(incidencia_7d * 1000, 0) AS v "
    "FROM metrics2 m JOIN feed USING (line_no) LEFT JOIN countries c ON c.iso_code = feed.iso_code "
    "QUALIFY ROW_NUMBER() OVER (PARTITION BY m.location, m.date ORDER BY line_no DESC) = 1) "
    "SELECT location, date, continent, incidencia_7d, "
    "CASE WHEN continent IS NOT NULL THEN AVG(incidencia_7d) OVER (PARTITION BY continent, date) END AS continent_mean, "
    "CASE WHEN continent IS NOT NULL AND v IS NOT NULL "
    "THEN RANK() OVER (PARTITION BY continent, date ORDER BY v DESC NULLS LAST) END AS place FROM daily")

SORTED_PANEL_REPORT_SQL = _with(_feed_cte(), _panel_cte()) + (
    "SELECT ROW_NUMBER() OVER (ORDER BY location, date, line_no) AS position, * FROM panel")

# ---------------------------------------------------------------- profiles


def _column_profile(cols: tuple[str, ...]) -> str:
    parts = []
    for c in cols:
        v = _num(c)
        parts.append(
            f"SELECT '{c}' AS columna, (COUNT(*) - COUNT({v}))::BIGINT AS n_nulos, "
            f"COALESCE(printf('%.2f', (COUNT(*) - COUNT({v})) * 100.0 / NULLIF(COUNT(*), 0))::DOUBLE, 0.0) "
            f"AS pct_nulos, MIN({v}) AS min, MAX({v}) AS max FROM feed")
    return _with(_feed_cte()) + " UNION ALL ".join(parts)


PROFILE_COLUMNS_SQL = _column_profile(("new_cases", "people_vaccinated", "population"))
PROFILE_ALL_COLUMNS_SQL = _column_profile(_MEASURES)


def _kpis(source: str, keys: str = "") -> str:
    return (
        f"SELECT {keys}'filas' AS kpi, CAST(COUNT(*) AS VARCHAR) AS valor FROM {source} "
        f"UNION ALL SELECT {keys}'fecha_min', strftime(MIN(date), '%Y-%m-%d') FROM {source} "
        f"UNION ALL SELECT {keys}'fecha_max', strftime(MAX(date), '%Y-%m-%d') FROM {source} "
        f"UNION ALL SELECT {keys}'unicos_location_date', CASE WHEN COUNT(*) = "
        f"(SELECT COUNT(*) FROM (SELECT DISTINCT location, date FROM {source})) "
        f"THEN 'True' ELSE 'False' END FROM {source}"
    )


PROFILE_TABLE_SQL = _with(_feed_cte()) + _kpis("feed")
PROFILING_JOB_SQL = ("SELECT 'tabla_perfilado' AS name, 4::BIGINT AS n_rows "
                     "UNION ALL SELECT 'tabla_perfilado_detalle', 3::BIGINT")

_RUN_LINES = (
    "names AS (SELECT DISTINCT run_id, trim(n) AS location FROM "
    "(SELECT run_id, UNNEST(string_split(entities, ',')) AS n FROM run_requests "
    "WHERE entities IS NOT NULL) WHERE trim(n) <> ''), "
    "run_lines AS (SELECT names.run_id, feed.* FROM feed JOIN names USING (location) "
    "UNION ALL SELECT r.run_id, feed.* FROM feed, run_requests r WHERE r.entities IS NULL)"
)
RUN_REQUESTED_PROFILES_SQL = _with(_feed_cte(), _RUN_LINES, (
    "agg AS (SELECT r.run_id, COUNT(l.line_no) AS filas, MIN(l.date) AS lo, MAX(l.date) AS hi, "
    "COUNT(l.line_no) - COUNT(DISTINCT (l.location, l.date)) FILTER (WHERE l.line_no IS NOT NULL) "
    "AS dup FROM run_requests r LEFT JOIN run_lines l ON l.run_id = r.run_id GROUP BY r.run_id)")) + (
    "SELECT run_id, 'filas' AS kpi, CAST(filas AS VARCHAR) AS valor FROM agg "
    "UNION ALL SELECT run_id, 'fecha_min', strftime(lo, '%Y-%m-%d') FROM agg "
    "UNION ALL SELECT run_id, 'fecha_max', strftime(hi, '%Y-%m-%d') FROM agg "
    "UNION ALL SELECT run_id, 'unicos_location_date', "
    "CASE WHEN dup = 0 THEN 'True' ELSE 'False' END FROM agg")

# ---------------------------------------------------------------- whole report job

MATERIALIZE_ALL_SQL = _with(
    _feed_cte(), _panel_cte(), _metrics_cte(),
    "rules AS (SELECT COUNT(*) AS n, "
    "COUNT(*) FILTER (WHERE location IS NULL OR date IS NULL) "
    f"+ COUNT(*) FILTER (WHERE COALESCE({_num('population')}, 0) <= 0) "
    f"+ COUNT(*) - {_DISTINCT_KEYS} "
    "+ COUNT(*) FILTER (WHERE date > current_date) AS v FROM feed)",
) + (
    "SELECT 'check_input' AS name, n::BIGINT AS n_rows, v = 0 AS passed FROM rules "
    "UNION ALL SELECT 'clean_panel', COUNT(*), NULL FROM panel "
    "UNION ALL SELECT 'incidence_7d', COUNT(*), NULL FROM metrics2 "
    "UNION ALL SELECT 'check_incidence_range', COUNT(incidencia_7d), "
    "COUNT(*) FILTER (WHERE NOT (incidencia_7d BETWEEN 0 AND 2000)) = 0 FROM metrics2 "
    "UNION ALL SELECT 'growth_factor_7d', COUNT(*), NULL FROM metrics2 "
    "UNION ALL SELECT 'latest_totals', COUNT(DISTINCT location), NULL FROM panel "
    "UNION ALL SELECT 'metrics_summary', COUNT(DISTINCT location), NULL FROM panel "
    "UNION ALL SELECT 'summary_report', COUNT(DISTINCT location), NULL FROM panel"
)

_RUN_PANEL = (
    "panel AS (SELECT run_id, location, date, COALESCE(" + _num("new_cases") + ", 0.0) AS new_cases, "
    + _num("population") + " AS population, line_no FROM run_lines "
    "WHERE location IS NOT NULL AND date IS NOT NULL AND population IS NOT NULL)"
)
RUN_REQUESTED_REPORTS_SQL = _with(
    _feed_cte(), _RUN_LINES, _RUN_PANEL,
    "m AS (SELECT *, AVG(CASE WHEN population <> 0 THEN new_cases / population * 100000 END) OVER "
    "(PARTITION BY run_id, location ORDER BY date, line_no ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) "
    "AS inc FROM panel)",
    "base AS (SELECT COUNT(*) AS n, "
    "COUNT(*) FILTER (WHERE location IS NULL OR date IS NULL) "
    f"+ COUNT(*) FILTER (WHERE COALESCE({_num('population')}, 0) <= 0) "
    f"+ COUNT(*) - {_DISTINCT_KEYS} AS v FROM feed)",
    "fut AS (SELECT r.run_id, COUNT(f.line_no) AS v FROM run_requests r LEFT JOIN feed f "
    "ON f.date > COALESCE(r.as_of, current_date) GROUP BY r.run_id)",
    "counts AS (SELECT r.run_id, COUNT(p.line_no) AS n_panel, COUNT(DISTINCT p.location) AS n_loc "
    "FROM run_requests r LEFT JOIN panel p ON p.run_id = r.run_id GROUP BY r.run_id)",
    "ranges AS (SELECT r.run_id, COUNT(m.inc) AS n, "
    "COUNT(*) FILTER (WHERE NOT (m.inc BETWEEN 0 AND 2000)) AS v "
    "FROM run_requests r LEFT JOIN m ON m.run_id = r.run_id GROUP BY r.run_id)",
) + (
    "SELECT fut.run_id, 'check_input' AS name, base.n::BIGINT AS n_rows, base.v + fut.v = 0 AS passed "
    "FROM fut, base "
    "UNION ALL SELECT run_id, 'clean_panel', n_panel, NULL FROM counts "
    "UNION ALL SELECT run_id, 'incidence_7d', n_panel, NULL FROM counts "
    "UNION ALL SELECT run_id, 'check_incidence_range', n, v = 0 FROM ranges "
    "UNION ALL SELECT run_id, 'growth_factor_7d', n_panel, NULL FROM counts "
    "UNION ALL SELECT run_id, 'latest_totals', n_loc, NULL FROM counts "
    "UNION ALL SELECT run_id, 'metrics_summary', n_loc, NULL FROM counts "
    "UNION ALL SELECT run_id, 'summary_report', n_loc, NULL FROM counts"
)

# ---------------------------------------------------------------- the repaired feed and its reports

_REPAIRED = (
    _feed_cte(),
    r"""named AS (SELECT f.* REPLACE (COALESCE((
            SELECT MIN(l.location) FROM locations l
            WHERE lower(trim(l.location, E' \t\n\r')) = lower(trim(f.location, E' \t\n\r'))
            HAVING COUNT(DISTINCT l.location) = 1), f.location) AS location)
        FROM feed f)""",
    "usable AS (SELECT location, date, COALESCE(" + _num("new_cases") + ", 0.0) AS new_cases, "
    + ", ".join(f"{_num(c)} AS {c}" for c in ("total_cases", "people_vaccinated", "population"))
    + ", line_no, iso_code FROM named WHERE location IS NOT NULL AND date <= current_date)",
    "repaired AS (SELECT * FROM usable WHERE population > 0 "
    "QUALIFY ROW_NUMBER() OVER (PARTITION BY location, date ORDER BY line_no DESC) = 1)",
)
REPAIRED_PANEL_SQL = _with(*_REPAIRED) + "SELECT * EXCLUDE (iso_code) FROM repaired"


def _weeks_cte(source: str, keys: str) -> str:
    w = f"PARTITION BY {keys} ORDER BY date"
    last = f"OVER ({w} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
    return (f"w1 AS (SELECT *, AVG(new_cases / NULLIF(population, 0) * 100000) {last} AS incidencia_7d, "
            f"CASE WHEN COUNT(*) {last} >= 7 THEN SUM(new_cases) {last} END AS cases_7d FROM {source}), "
            f"weeks AS (SELECT *, LAG(cases_7d, 7) OVER ({w}) AS cases_7d_prev FROM w1)")


AREA_REPORT_SQL = _with(
    *_REPAIRED,
    "counted AS (SELECT r.*, c.continent FROM repaired r LEFT JOIN countries c USING (iso_code) WHERE location NOT IN ("
    "SELECT location FROM locations WHERE level = 'country' AND iso_code IN (SELECT iso_code FROM locations WHERE level = 'region')))",
    "areas AS (SELECT 'country' AS level, iso_code AS area, * FROM counted UNION ALL SELECT 'continent', continent, * FROM counted "
    "WHERE continent IS NOT NULL UNION ALL SELECT 'world', 'world', * FROM counted)",
    "days AS (SELECT level, area, date, COUNT(*) AS n_locations, SUM(new_cases) AS new_cases, SUM(population) AS population "
    "FROM areas GROUP BY ALL)",
    _weeks_cte("days", "level, area"),
) + ("SELECT level, area, date, n_locations, new_cases, population, incidencia_7d, "
     "cases_7d / NULLIF(cases_7d_prev, 0) AS factor_crec_7d FROM weeks")

GROWTH_PHASES_SQL = _with(
    *_REPAIRED, _weeks_cte("repaired", "location"),
    "marked AS (SELECT *, COALESCE(cases_7d > cases_7d_prev + 1e-6, false) AS grows, "
    "ROW_NUMBER() OVER (PARTITION BY location ORDER BY date) AS place, COUNT(*) OVER (PARTITION BY location) AS places FROM weeks)",
    "runs AS (SELECT *, place - ROW_NUMBER() OVER (PARTITION BY location ORDER BY date) AS run FROM marked WHERE grows)",
    "peaks AS (SELECT *, MAX(cases_7d) OVER (PARTITION BY location, run) AS peak FROM runs)",
) + ("SELECT location, MIN(date) AS phase_start, MAX(date) AS phase_end, COUNT(*) AS n_rows, MAX(peak) AS peak_cases_7d, "
     "MIN(date) FILTER (WHERE cases_7d >= peak - 1e-6) AS peak_date, MAX(place) = MAX(places) AS ongoing FROM peaks GROUP BY location, run")

VACCINATION_MILESTONES_SQL = _with(
    *_REPAIRED, "known AS (SELECT * FROM repaired WHERE people_vaccinated IS NOT NULL)",
    f"shares AS (SELECT UNNEST({list(map(float, MILESTONES))}::DOUBLE[]) AS share)",
    "last AS (SELECT * FROM known QUALIFY ROW_NUMBER() OVER (PARTITION BY location ORDER BY date DESC) = 1)",
) + ("SELECT l.location, s.share, (SELECT MIN(k.date) FROM known k WHERE k.location = l.location "
     "AND k.people_vaccinated * 100 >= s.share * k.population) AS reached_on, l.date AS last_date, "
     "l.people_vaccinated AS last_vaccinated, l.people_vaccinated / l.population * 100 AS last_pct FROM last l, shares s")


def _newest_cases(source: str) -> str:
    return (f"(WITH {_feed_cte(source)}, {_panel_cte()} SELECT location, date, new_cases FROM panel "
            "QUALIFY ROW_NUMBER() OVER (PARTITION BY location, date ORDER BY line_no DESC) = 1)")


COMPARE_SOURCES_SQL = (
    "SELECT location, date, CASE WHEN b.new_cases IS NULL THEN 'only_first' WHEN a.new_cases IS NULL THEN 'only_second' "
    "WHEN a.new_cases = b.new_cases THEN 'same' ELSE 'differs' END AS status, a.new_cases AS first_cases, b.new_cases AS second_cases, "
    f"b.new_cases - a.new_cases AS difference FROM {_newest_cases('daily_reports')} a FULL JOIN {_newest_cases('resent_reports')} b "
    "USING (location, date)")

CHECK_REQUESTED_NAMES_SQL = _with(
    _feed_cte(), _panel_cte(),
    r"names AS (SELECT DISTINCT run_id, regexp_replace(regexp_replace(name, '^\s+', ''), '\s+$', '') AS name "
    "FROM (SELECT run_id, UNNEST(string_split(entities, ',')) AS name FROM run_requests))",
    "counted AS (SELECT run_id, name, (SELECT COUNT(*) FROM panel WHERE location = name) AS n_rows FROM names WHERE name <> '')",
    # The textbook recurrence, row by row over lists of code points, for the few names that match nothing.
    "pairs AS (SELECT DISTINCT name, location, string_split(lower(name), '') AS a, string_split(lower(location), '') AS b "
    "FROM counted, locations WHERE n_rows = 0)",
    "steps AS (SELECT name, location, a, b, 0 AS k, range(len(b) + 1) AS line FROM pairs UNION ALL "
    "SELECT name, location, a, b, k + 1, list_reduce(range(1, len(b) + 1), lambda done, j: list_append(done, "
    "LEAST(line[j + 1] + 1, done[j] + 1, line[j] + (a[k + 1] <> b[j])::BIGINT)), [k + 1]::BIGINT[]) FROM steps WHERE k < len(a))",
    "near AS (SELECT name, location, line[-1] AS distance FROM steps WHERE k = len(a) "
    "QUALIFY ROW_NUMBER() OVER (PARTITION BY name ORDER BY line[-1], location) = 1)",
).replace("WITH ", "WITH RECURSIVE ", 1) + (
    "SELECT run_id, name, n_rows, location AS suggestion, distance FROM counted LEFT JOIN near USING (name)")

_OLD = _BASE.replace("daily_reports", f"(SELECT * FROM daily_reports WHERE published_at < DATE '{REVISION_CUTOFF}' + INTERVAL 1 DAY)")
REVISED_INCIDENCE_SQL = (
    f"WITH old AS ({_OLD} SELECT line_no, incidencia_7d AS o FROM metrics2), now AS ({INCIDENCE_7D_SQL}) "
    "SELECT now.line_no, location, date, CASE WHEN old.line_no IS NULL THEN 'new' ELSE 'revised' END AS change, "
    "o AS old_incidence, incidencia_7d AS new_incidence FROM now LEFT JOIN old USING (line_no) "
    "WHERE old.line_no IS NULL OR (o IS NULL) <> (incidencia_7d IS NULL) OR abs(incidencia_7d - o) > 1e-9 * greatest(1, abs(o))")

CASE_FORECAST_SQL = _with(
    *_REPAIRED[:2],
    f"days AS (SELECT location, date, {_num('new_cases')} AS cases FROM named WHERE location IS NOT NULL AND date <= current_date "
    f"AND {_num('new_cases')} IS NOT NULL QUALIFY ROW_NUMBER() OVER (PARTITION BY location, date ORDER BY line_no DESC) = 1)",
    "ends AS (SELECT location, MAX(date) AS last_date FROM days GROUP BY location)",
    "weeks AS (SELECT location, last_date, (last_date - date) // 7 AS ago, GREATEST(SUM(cases), 0) AS cases "
    "FROM days JOIN ends USING (location) GROUP BY ALL)",
    "tried AS (SELECT w.*, n.cases AS next_cases, share, ROUND(w.cases * POW(LEAST(GREATEST("
    "COALESCE((w.cases + 1) / (p.cases + 1), 1), 1.0::DOUBLE / 3), 3), share)) AS guess FROM weeks w "
    "LEFT JOIN weeks p ON p.location = w.location AND p.ago = w.ago + 1 LEFT JOIN weeks n ON n.location = w.location AND n.ago = w.ago - 1 "
    "CROSS JOIN (SELECT UNNEST([0, 0.25, 0.5, 0.75, 1]::DOUBLE[]) AS share))",
    "judged AS (SELECT t.location, t.ago, t.share, AVG(ABS(e.guess - e.next_cases)) AS past_error FROM tried t LEFT JOIN tried e "
    "ON e.location = t.location AND e.share = t.share AND e.ago BETWEEN t.ago + 1 AND t.ago + 26 GROUP BY ALL)",
    "chosen AS (SELECT * FROM tried JOIN judged USING (location, ago, share) "
    "QUALIFY ROW_NUMBER() OVER (PARTITION BY location, ago ORDER BY past_error NULLS FIRST, share) = 1)",
    "errors AS (SELECT location, COUNT(next_cases) AS n_past, AVG(ABS(guess - next_cases)) AS mean_error, "
    "AVG(ABS(cases - next_cases)) AS repeat_error, QUANTILE_CONT(ABS(guess - next_cases), 0.8) AS reach "
    "FROM chosen WHERE ago <= 26 GROUP BY location)",
) + ("SELECT location, last_date, cases AS cases_7d, share AS growth_carried, guess AS forecast_7d, "
     "CASE WHEN reach IS NOT NULL THEN GREATEST(guess - reach, 0) END AS low, guess + reach AS high, n_past, mean_error, repeat_error "
     "FROM chosen JOIN errors USING (location) WHERE ago = 0")
