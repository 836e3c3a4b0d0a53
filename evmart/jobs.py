"""Job entry points: each takes a session and the folder holding the input tables.

The folder holds ``registrations.parquet``, ``income_responses.parquet`` and
``export_requests.parquet``. Warehouse reports share one staged build per
session and income year (see ``evmart.plans.warehouse.staged_from_paths``);
jobs that write files take an output folder, defaulting to a folder under
the session's shared work area.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evmart.operators.csv_export import read_export
from evmart.plans import charging_sites as S
from evmart.plans import cleaning as C
from evmart.plans import column_usage as CU
from evmart.plans import dependencies as FD
from evmart.plans import exports as X
from evmart.plans import geography as G
from evmart.plans import income_history as H
from evmart.plans import modeling as M
from evmart.plans import reconciliation as L
from evmart.plans import registrations as R
from evmart.plans import report_updates as U
from evmart.plans import reports as Q
from evmart.plans import validation as V
from evmart.plans import vehicle_history as VH
from evmart.plans import versions as D
from evmart.plans.cleaning import DEFAULT_INCOME_YEAR, DEFAULT_LINE_CODE
from evmart.plans.warehouse import (
    DIMENSIONS,
    StagedWarehouse,
    clean_declared,
    dimension,
    income_declared,
    staged_clean,
    staged_from_paths,
    warehouse_declared,
)
from evmart.schema import WAREHOUSE_DATABASE
from evmart.session import work_path
from evmart.streaming import merge_vehicle_changes, vehicle_table
from evmart.sources import income_elements as _income_elements
from evmart.sources import read_export_requests, read_income_responses, read_registrations

YEAR = DEFAULT_INCOME_YEAR


def registrations_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/registrations.parquet"


def previous_registrations_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/previous_registrations.parquet"


def income_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/income_responses.parquet"


def export_requests_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/export_requests.parquet"


def warehouse(spark: SparkSession, data_dir: str, year: int = YEAR, line_code: int = DEFAULT_LINE_CODE) -> StagedWarehouse:
    return staged_from_paths(spark, registrations_path(data_dir), income_path(data_dir), year, line_code)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_registrations(spark, registrations_path(data_dir))


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_income_responses(spark, income_path(data_dir))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_clean(spark, registrations_path(data_dir))


def _dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A dimension built from the registrations alone."""
    return warehouse_declared(dimension(_clean(spark, data_dir), name), name)


# ------------------------------------------------------------------ cleaning and the six tables


def clean_income(spark: SparkSession, data_dir: str, year: int = YEAR, line_code: int = DEFAULT_LINE_CODE) -> DataFrame:
    return income_declared(C.clean_income(_responses(spark, data_dir), year, line_code))


def clean_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_declared(_clean(spark, data_dir))


def enrich_registrations(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    w = warehouse(spark, data_dir, year)
    return C.declared_types(w.enriched, C.ENRICHED_COLUMNS)


def county_income(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return warehouse(spark, data_dir, year).declared("county_income")


def location_info(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return warehouse(spark, data_dir, year).declared("location_info")


def vehicle_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension(spark, data_dir, "vehicle_types")


def cafv_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension(spark, data_dir, "cafv_eligibility")


def utility_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension(spark, data_dir, "utility_companies")


def fact_vehicles(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return warehouse(spark, data_dir, year).declared("vehicles")


# ------------------------------------------------------------------ constraints and the load


def primary_key_violations(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return V.primary_key_report(spark, warehouse(spark, data_dir, year))


def foreign_key_violations(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return V.foreign_key_report(spark, warehouse(spark, data_dir, year))


def not_null_violations(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return V.not_null_report(spark, warehouse(spark, data_dir, year))


def prefix_violations(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return V.prefix_report(spark, warehouse(spark, data_dir, year))


def width_violations(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return V.width_report(spark, warehouse(spark, data_dir, year))


def constraint_summary(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return V.summary_report(spark, warehouse(spark, data_dir, year))


def _target(spark: SparkSession, warehouse_root: str | None) -> tuple[str, str]:
    """Where a load publishes: the folder and the catalog database. Without a folder it is a trial apart from the real ones."""
    if warehouse_root:
        return warehouse_root, WAREHOUSE_DATABASE
    return work_path(spark, "warehouse", uuid.uuid4().hex), f"{WAREHOUSE_DATABASE}_trial"


def build_warehouse(spark: SparkSession, data_dir: str, year: int = YEAR, warehouse_root: str | None = None) -> DataFrame:
    """Full refresh into ``warehouse_root``; returns the constraint summary of the build.

    Without ``warehouse_root`` it is a trial in the work area, with a catalog database of its own.
    """
    root, database = _target(spark, warehouse_root)
    return V.build_warehouse(spark, registrations_path(data_dir), income_path(data_dir), root, year, database=database)


def build_warehouse_from_files(
    spark: SparkSession, registrations: str, income: str, year: int = YEAR, warehouse_root: str | None = None
) -> DataFrame:
    """Full refresh from the extract's CSV files and JSON income responses; returns the vehicles table as built."""
    root, database = _target(spark, warehouse_root)
    return V.refresh_warehouse(spark, registrations, income, root, year, database=database).declared("vehicles")


def publish_with_quarantine(spark: SparkSession, data_dir: str, year: int = YEAR, warehouse_root: str | None = None) -> DataFrame:
    """Load the lines that can be loaded; returns those set aside, with the reason."""
    root, database = _target(spark, warehouse_root)
    return V.publish_with_quarantine(spark, _raw(spark, data_dir), _responses(spark, data_dir), root, year, database=database)


def refresh_keeping_keys(spark: SparkSession, data_dir: str, year: int = YEAR, warehouse_root: str | None = None) -> DataFrame:
    """Refresh a warehouse built from the previous extract; its dimension members keep their keys. Returns the vehicles table."""
    root, database = _target(spark, warehouse_root)
    first = staged_from_paths(spark, previous_registrations_path(data_dir), income_path(data_dir), year)
    income = C.clean_income(_responses(spark, data_dir), year)
    refreshed = V.load_warehouse(spark, _raw(spark, data_dir), income, root, year, database=database, keep_keys_of=first.tables)
    return refreshed.declared("vehicles")


def warehouse_diff(spark: SparkSession, data_dir: str, year_before: int = YEAR - 1, year: int = YEAR) -> DataFrame:
    """What changed from the previous extract and income year to the present ones, table by table."""
    before = staged_from_paths(spark, previous_registrations_path(data_dir), income_path(data_dir), year_before)
    return D.warehouse_diff(before.tables, warehouse(spark, data_dir, year).tables)


def vehicle_history(spark: SparkSession, data_dir: str, history_root: str | None = None) -> DataFrame:
    """The versions of every vehicle after the previous extract (1) and the present one (2) were applied."""
    root = history_root or work_path(spark, "vehicle_history", uuid.uuid4().hex)
    VH.apply_extract(read_registrations(spark, previous_registrations_path(data_dir)), root, 1)
    VH.apply_extract(_raw(spark, data_dir), root, 2)
    return VH.vehicle_history(spark, root)


def report_changes(spark: SparkSession, data_dir: str, year: int = YEAR, reports_root: str | None = None) -> DataFrame:
    """Figures of the two published reports that change from the previous extract to the present one."""
    root = reports_root or work_path(spark, "reports", uuid.uuid4().hex)
    U.update_reports(spark, staged_from_paths(spark, previous_registrations_path(data_dir), income_path(data_dir), year).tables, root)
    return U.update_reports(spark, warehouse(spark, data_dir, year).tables, root)


# ------------------------------------------------------------------ audits


def load_reconciliation(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return L.load_reconciliation(_raw(spark, data_dir), C.clean_income(_responses(spark, data_dir), year))


def enrich_without_loss(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return L.enrich_without_loss(_raw(spark, data_dir), C.clean_income(_responses(spark, data_dir), year))


def income_join_dropped(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    w = warehouse(spark, data_dir, year)
    return C.income_join_dropped(w.clean, w.income)


def zip_county_conflicts(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    w = warehouse(spark, data_dir, year)
    return Q.zip_county_conflicts(w.tables, w.enriched)


def locations_missing_coordinates(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return Q.locations_missing_coordinates(warehouse(spark, data_dir, year).tables)


def unmasked_vin_audit(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return Q.unmasked_vin_audit(warehouse(spark, data_dir, year).tables)


# ------------------------------------------------------------------ reports


def model_registrations(
    spark: SparkSession, data_dir: str, year: int = YEAR, model: str = Q.DEFAULT_MODEL, state: str = Q.DEFAULT_STATE
) -> DataFrame:
    return Q.model_registrations(warehouse(spark, data_dir, year).tables, model, state)


def model_count_by_county(
    spark: SparkSession, data_dir: str, year: int = YEAR, model: str = Q.DEFAULT_MODEL, state: str = Q.DEFAULT_STATE
) -> DataFrame:
    return Q.model_count_by_county(warehouse(spark, data_dir, year).tables, model, state)


def most_registered_model(spark: SparkSession, data_dir: str, state: str = Q.DEFAULT_STATE, year: int = YEAR) -> str | None:
    """The model with the most registered vehicles in ``state`` (ties: smallest name)."""
    top = (
        Q.county_model_counts(warehouse(spark, data_dir, year).tables)
        .where(F.col("state") == state)
        .groupBy("model")
        .agg(F.sum("vehicle_count").alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_last("model"))
        .limit(1)
        .collect()
    )
    return top[0]["model"] if top else None


def model_count_top5(
    spark: SparkSession, data_dir: str, year: int = YEAR, model: str = Q.DEFAULT_MODEL, state: str = Q.DEFAULT_STATE
) -> DataFrame:
    return Q.model_count_top(warehouse(spark, data_dir, year).tables, model, state, 5)


def vehicles_with_range(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    out = Q.vehicles_with_range(warehouse(spark, data_dir, year).tables)
    return out.withColumn("electric_range", out["electric_range"].cast("decimal(10,1)"))


def top_range_models(spark: SparkSession, data_dir: str, year: int = YEAR, k: int = 10) -> DataFrame:
    return Q.top_range_models(warehouse(spark, data_dir, year).tables, k)


def types_by_make(spark: SparkSession, data_dir: str, make: str = "FORD") -> DataFrame:
    return Q.types_by_make({"vehicle_types": vehicle_types(spark, data_dir)}, make)


def models_by_make(spark: SparkSession, data_dir: str, make: str = "TESLA") -> DataFrame:
    return Q.models_by_make({"vehicle_types": vehicle_types(spark, data_dir)}, make)


def county_model_counts(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return Q.county_model_counts(warehouse(spark, data_dir, year).tables)


def ev_type_share_by_county(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return Q.ev_type_share_by_county(warehouse(spark, data_dir, year).tables)


def registrations_rollup(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return Q.registrations_rollup(warehouse(spark, data_dir, year).tables)


def make_type_cube(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return Q.make_type_cube(warehouse(spark, data_dir, year).tables)


def model_year_running_total(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return Q.model_year_running_total(warehouse(spark, data_dir, year).tables)


def top_makes_per_county(spark: SparkSession, data_dir: str, year: int = YEAR, n: int = 3) -> DataFrame:
    return Q.top_makes_per_county(warehouse(spark, data_dir, year).tables, n)


def make_share_by_county(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return Q.make_share_by_county(warehouse(spark, data_dir, year).tables)


def models_in_state_not_other(
    spark: SparkSession, data_dir: str, year: int = YEAR, state_a: str = "WA", state_b: str = "OR"
) -> DataFrame:
    return Q.models_in_state_not_other(warehouse(spark, data_dir, year).tables, state_a, state_b)


def models_in_both_states(
    spark: SparkSession, data_dir: str, year: int = YEAR, state_a: str = "WA", state_b: str = "OR"
) -> DataFrame:
    return Q.models_in_both_states(warehouse(spark, data_dir, year).tables, state_a, state_b)


def utility_vehicle_counts(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return Q.utility_vehicle_counts(warehouse(spark, data_dir, year).tables)


def utility_member_counts(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return Q.utility_member_counts(warehouse(spark, data_dir, year).tables)


def range_stats_by_make(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    out = Q.range_stats_by_make(warehouse(spark, data_dir, year).tables)
    return out.withColumn("min_range", out["min_range"].cast("decimal(10,1)")).withColumn(
        "max_range", out["max_range"].cast("decimal(10,1)")
    )


def msrp_by_model_year(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    out = Q.msrp_by_model_year(warehouse(spark, data_dir, year).tables)
    return out.withColumn("max_msrp", out["max_msrp"].cast("decimal(10,2)"))


def eligibility_by_model_year(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return Q.eligibility_by_model_year(warehouse(spark, data_dir, year).tables)


def vehicles_without_utility(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return Q.vehicles_without_utility(warehouse(spark, data_dir, year).tables)


def district_registrations(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return Q.district_registrations(warehouse(spark, data_dir, year).tables)


def new_models_by_year(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return Q.new_models_by_year(warehouse(spark, data_dir, year).tables)


def zip_vehicle_counts(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    out = Q.zip_vehicle_counts(warehouse(spark, data_dir, year).tables)
    return out.withColumn("latitude", out["latitude"].cast("decimal(10,6)")).withColumn(
        "longitude", out["longitude"].cast("decimal(10,6)")
    )


def registrations_per_income(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    out = Q.registrations_per_income(warehouse(spark, data_dir, year).tables)
    return out.withColumn("percapita_income", out["percapita_income"].cast("decimal(10,2)"))


def county_income_rank(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    w = warehouse(spark, data_dir, year)
    out = Q.county_income_rank(w.tables, w.income)
    return out.withColumn("percapita_income", out["percapita_income"].cast("decimal(10,2)"))


# ------------------------------------------------------------------ registration lines


def city_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.city_registrations(_clean(spark, data_dir))


def tract_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.tract_registrations(_clean(spark, data_dir))


def repeated_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.repeated_vehicle_ids(_raw(spark, data_dir))


def latest_registration_per_vehicle(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge the extract's lines into the persistent vehicle table under ``table_root`` and return it.

    Without ``table_root`` a new table is made in the work area. Merging the
    same extract into an existing table again changes nothing.
    """
    table_root = table_root or work_path(spark, "vehicle_table", uuid.uuid4().hex)
    merge_vehicle_changes(_raw(spark, data_dir), table_root)
    return vehicle_table(spark, table_root)


def approx_distinct_vehicles_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_vehicles_by_county(_raw(spark, data_dir))


def approx_range_quantiles_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_range_quantiles_by_make(_clean(spark, data_dir))


def approx_top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_top_models(_raw(spark, data_dir))


def sample_registrations_by_county(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    return R.sample_registrations_by_county(_clean(spark, data_dir), fraction)


def county_label_mismatches(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    w = warehouse(spark, data_dir, year)
    return R.county_label_mismatches(w.clean, w.income)


def county_fleet_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.county_fleet_changes(read_registrations(spark, previous_registrations_path(data_dir)), _raw(spark, data_dir))


def repair_vehicle_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.repair_vehicle_names(_raw(spark, data_dir))


def release_anonymous_counts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return R.release_anonymous_counts(_clean(spark, data_dir), k)


# ------------------------------------------------------------------ income history


def ev_adoption_by_county(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return H.ev_adoption_by_county(warehouse(spark, data_dir, year).tables, _responses(spark, data_dir), year)


def ev_profile_by_income_band(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return H.ev_profile_by_income_band(warehouse(spark, data_dir, year).tables, _responses(spark, data_dir), year)


def market_gaps(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return H.market_gaps(warehouse(spark, data_dir, year).tables, _responses(spark, data_dir), year)


def income_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.income_periods(_responses(spark, data_dir))


def income_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return _income_elements(_responses(spark, data_dir))


def latest_income_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.latest_income_fetch(_responses(spark, data_dir))


def income_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.income_revisions(_responses(spark, data_dir))


def income_response_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.income_response_errors(_responses(spark, data_dir))


def unparseable_income_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.unparseable_income_values(_responses(spark, data_dir))


def income_year_over_year(spark: SparkSession, data_dir: str, line_code: int = DEFAULT_LINE_CODE) -> DataFrame:
    return H.income_year_over_year(_responses(spark, data_dir), line_code)


def income_asof_model_year(spark: SparkSession, data_dir: str, line_code: int = DEFAULT_LINE_CODE) -> DataFrame:
    return H.income_asof_model_year(_clean(spark, data_dir), _responses(spark, data_dir), line_code)


# ------------------------------------------------------------------ exports


def export_table_csv(
    spark: SparkSession, data_dir: str, table: str = "utility_companies", year: int = YEAR, out_root: str | None = None
) -> DataFrame:
    tables = {table: _dimension(spark, data_dir, table)} if table in DIMENSIONS else warehouse(spark, data_dir, year).tables
    return X.export_table_csv(tables, table, out_root or work_path(spark, "exports"))


def stage_warehouse_csv(spark: SparkSession, data_dir: str, year: int = YEAR, out_root: str | None = None) -> DataFrame:
    return X.stage_warehouse_csv(spark, warehouse(spark, data_dir, year).tables, out_root or work_path(spark, "staging_csv"))


VEHICLE_INCOME = """
SELECT v.dol_vehicle_id, t.model_year, i.income_year, i.percapita_income
FROM vehicles v JOIN vehicle_types t USING (vehicle_type_id) JOIN county_income i ON v.fips_code = i.fips_code
"""


def replace_export(spark: SparkSession, data_dir: str, years: tuple[int, ...] = (YEAR - 1, YEAR), out_root: str | None = None) -> DataFrame:
    """Export each vehicle's county income for one year after the other under one name; returns what the name then holds."""
    root, name = out_root or work_path(spark, "exports"), "vehicle_income"
    for year in years:
        X.export_query(spark, VEHICLE_INCOME, name, warehouse(spark, data_dir, year).root, root)
    return read_export(spark, root, name, "dol_vehicle_id string, model_year string, income_year string, percapita_income decimal(10,2)")


def vet_export_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.vet_export_requests(spark, read_export_requests(spark, export_requests_path(data_dir)))


def warehouse_column_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return CU.warehouse_column_usage(spark, read_export_requests(spark, export_requests_path(data_dir)))


def run_export_requests(spark: SparkSession, data_dir: str, year: int = YEAR, out_root: str | None = None) -> DataFrame:
    requests = read_export_requests(spark, export_requests_path(data_dir))
    staged = warehouse(spark, data_dir, year)
    return X.run_export_requests(spark, requests, staged.root, out_root or work_path(spark, "export_requests"))


# ------------------------------------------------------------------ structure, hot spots, imputation


def zip_county_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.zip_county_components(_clean(spark, data_dir))


def cluster_vehicle_locations(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    return G.cluster_vehicle_locations(_clean(spark, data_dir), k)


def place_charging_sites(spark: SparkSession, data_dir: str, km: float = 50.0) -> DataFrame:
    return S.place_charging_sites(_raw(spark, data_dir), km)


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.column_dependencies(_raw(spark, data_dir))


def impute_missing_range(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return M.impute_missing_range(warehouse(spark, data_dir, year).tables)
