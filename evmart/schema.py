"""Schemas of the raw inputs and the declared warehouse: types, keys and checks.

The warehouse declarations are data, not code: the constraint checks in
``evmart.operators.constraints`` are driven entirely by the lists below, so a
new rule is one line here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# ---------------------------------------------------------------- raw inputs

REGISTRATIONS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("source_line", T.LongType()),
        T.StructField("dol_vehicle_id", T.LongType()),
        T.StructField("vin_1_10", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("model_year", T.IntegerType()),
        T.StructField("make", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("electric_vehicle_type", T.StringType()),
        T.StructField("cafv_eligibility", T.StringType()),
        T.StructField("electric_range", T.DoubleType()),
        T.StructField("base_msrp", T.DoubleType()),
        T.StructField("legislative_district", T.IntegerType()),
        T.StructField("vehicle_location", T.StringType()),
        T.StructField("electric_utility", T.StringType()),
        T.StructField("census_tract_2020", T.LongType()),
    ]
)
REGISTRATION_COLUMNS = [f.name for f in REGISTRATIONS_SCHEMA.fields]

# Header of the registration CSV extract, mapped to the column names above.
REGISTRATION_CSV_HEADERS = {
    "DOL Vehicle ID": "dol_vehicle_id",
    "VIN (1-10)": "vin_1_10",
    "County": "county",
    "City": "city",
    "State": "state",
    "Postal Code": "postal_code",
    "Model Year": "model_year",
    "Make": "make",
    "Model": "model",
    "Electric Vehicle Type": "electric_vehicle_type",
    "Clean Alternative Fuel Vehicle (CAFV) Eligibility": "cafv_eligibility",
    "Electric Range": "electric_range",
    "Base MSRP": "base_msrp",
    "Legislative District": "legislative_district",
    "Vehicle Location": "vehicle_location",
    "Electric Utility": "electric_utility",
    "2020 Census Tract": "census_tract_2020",
}

INCOME_ELEMENT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in ["Code", "GeoFips", "GeoName", "TimePeriod", "CL_UNIT", "UNIT_MULT", "DataValue", "NoteRef"]
    ]
)

INCOME_RESPONSE_BODY_SCHEMA = T.StructType(
    [
        T.StructField(
            "Request",
            T.StructType(
                [
                    T.StructField(
                        "RequestParam",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("ParameterName", T.StringType()),
                                    T.StructField("ParameterValue", T.StringType()),
                                ]
                            )
                        ),
                    )
                ]
            ),
        ),
        T.StructField(
            "Results",
            T.StructType(
                [
                    T.StructField("Statistic", T.StringType()),
                    T.StructField("UnitOfMeasure", T.StringType()),
                    T.StructField("Data", T.ArrayType(INCOME_ELEMENT_SCHEMA)),
                    T.StructField(
                        "Error",
                        T.StructType(
                            [
                                T.StructField("APIErrorCode", T.StringType()),
                                T.StructField("APIErrorDescription", T.StringType()),
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)

INCOME_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("BEAAPI", INCOME_RESPONSE_BODY_SCHEMA),
    ]
)

EXPORT_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("export_name", T.StringType()),
        T.StructField("query_text", T.StringType()),
    ]
)

# ------------------------------------------------------------- the warehouse

WAREHOUSE_DATABASE = "ev_db"

# Declared column types of the six tables, in column order (the DDL).
WAREHOUSE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "cafv_eligibility": [("cafv_id", "varchar(5)"), ("cafv_eligibility", "string")],
    "utility_companies": [("utility_company_id", "varchar(5)"), ("utility_company_name", "string")],
    "county_income": [
        ("fips_code", "varchar(5)"),
        ("income_year", "varchar(4)"),
        ("percapita_income", "decimal(10,2)"),
    ],
    "location_info": [
        ("postal_code", "varchar(5)"),
        ("fips_code", "varchar(5)"),
        ("county", "string"),
        ("city", "string"),
        ("state", "varchar(2)"),
        ("legislative_district", "string"),
        ("latitude", "decimal(10,6)"),
        ("longitude", "decimal(10,6)"),
        ("census_tract_2020", "string"),
    ],
    "vehicle_types": [
        ("vehicle_type_id", "varchar(6)"),
        ("model_year", "varchar(4)"),
        ("make", "string"),
        ("model", "string"),
        ("ev_type", "string"),
    ],
    "vehicles": [
        ("dol_vehicle_id", "varchar(9)"),
        ("vehicle_type_id", "varchar(6)"),
        ("postal_code", "varchar(5)"),
        ("fips_code", "varchar(5)"),
        ("utility_company_id", "varchar(5)"),
        ("cafv_id", "varchar(5)"),
        ("vin", "varchar(10)"),
        ("electric_range", "decimal(10,1)"),
        ("base_msrp", "decimal(10,2)"),
    ],
}

# Parents before children: the order in which tables are loaded.
LOAD_ORDER = ["cafv_eligibility", "utility_companies", "county_income", "location_info", "vehicle_types", "vehicles"]

PRIMARY_KEYS = {
    "cafv_eligibility": "cafv_id",
    "utility_companies": "utility_company_id",
    "county_income": "fips_code",
    "location_info": "postal_code",
    "vehicle_types": "vehicle_type_id",
    "vehicles": "dol_vehicle_id",
}


@dataclass(frozen=True)
class ForeignKey:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


FOREIGN_KEYS = [
    ForeignKey("location_info", "fips_code", "county_income", "fips_code"),
    ForeignKey("vehicles", "vehicle_type_id", "vehicle_types", "vehicle_type_id"),
    ForeignKey("vehicles", "postal_code", "location_info", "postal_code"),
    ForeignKey("vehicles", "fips_code", "county_income", "fips_code"),
    ForeignKey("vehicles", "utility_company_id", "utility_companies", "utility_company_id"),
    ForeignKey("vehicles", "cafv_id", "cafv_eligibility", "cafv_id"),
]

# (table, column, blocking). Missing coordinates, city, make and model only warn:
# the source data has them and rejecting those loads would reject real extracts.
NOT_NULL = [
    ("county_income", "income_year", True),
    ("location_info", "county", True),
    ("location_info", "city", False),
    ("location_info", "state", True),
    ("location_info", "latitude", False),
    ("location_info", "longitude", False),
    ("vehicle_types", "model_year", True),
    ("vehicle_types", "make", False),
    ("vehicle_types", "model", False),
    ("vehicles", "vehicle_type_id", True),
    ("vehicles", "postal_code", True),
    ("vehicles", "vin", True),
]

# (table, column, required prefix); the VIN must be masked.
PREFIXES = [
    ("cafv_eligibility", "cafv_id", "cafv"),
    ("utility_companies", "utility_company_id", "uc"),
    ("vehicle_types", "vehicle_type_id", "vm"),
    ("vehicles", "vehicle_type_id", "vm"),
    ("vehicles", "utility_company_id", "uc"),
    ("vehicles", "cafv_id", "cafv"),
    ("vehicles", "vin", "xxxxxx"),
]


def width_rules() -> list[tuple[str, str, str]]:
    """(table, column, declared type) for every bounded text or decimal column."""
    rules = []
    for table in LOAD_ORDER:
        for column, declared in WAREHOUSE_COLUMNS[table]:
            if declared.startswith("varchar(") or declared.startswith("decimal("):
                rules.append((table, column, declared))
    return rules


def parse_declared(declared: str) -> tuple[str, int, int]:
    """'varchar(5)' -> ('varchar', 5, 0); 'decimal(10,2)' -> ('decimal', 10, 2)."""
    kind, args = declared.rstrip(")").split("(")
    numbers = [int(x) for x in args.split(",")]
    return kind, numbers[0], numbers[1] if len(numbers) > 1 else 0


def spark_type(declared: str) -> str:
    """Spark type used to store a declared column (text lengths are checked, not typed)."""
    if declared.startswith("decimal("):
        return declared
    return "string"


# Staging CSV names and headers, per table.
STAGING_FILES = {
    "county_income": ("income_data.csv", ["FIPS code", "Income Year", "PerCapita Income"]),
    "location_info": (
        "location.csv",
        [
            "Postal Code",
            "FIPS code",
            "County",
            "City",
            "State",
            "Legislative District",
            "Latitude",
            "Longitude",
            "2020 Census Tract",
        ],
    ),
    "vehicle_types": ("vehicle_types.csv", ["Vehicle Type ID", "Model Year", "Make", "Model", "Electric Vehicle Type"]),
    "cafv_eligibility": (
        "csfv_eligibility.csv",
        ["CAFV Eligibility ID", "Clean Alternative Fuel Vehicle (CAFV) Eligibility"],
    ),
    "utility_companies": ("utilities.csv", ["Electric Company ID", "Electric Utility"]),
    "vehicles": (
        "vehicle.csv",
        [
            "DOL Vehicle ID",
            "Vehicle Type ID",
            "Postal Code",
            "FIPS code",
            "Electric Company ID",
            "CAFV Eligibility ID",
            "VIN (1-10)",
            "Electric Range",
            "Base MSRP",
        ],
    ),
}
