"""Declared schemas of the raw tables the jobs read.

Reading with a declared schema (instead of inferring one) keeps a job from
silently running on a file whose columns or types have drifted.
"""

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_I = T.IntegerType()
_DATE = T.DateType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "fact_sales": _struct(
        ("order_number", _S),
        ("product_key", _L),
        ("customer_key", _L),
        ("order_date", _DATE),
        ("shipping_date", _DATE),
        ("due_date", _DATE),
        ("sales_amount", _L),
        ("quantity", _L),
        ("price", _L),
    ),
    "dim_products": _struct(
        ("product_key", _L),
        ("product_id", _L),
        ("product_number", _S),
        ("product_name", _S),
        ("category_id", _L),
        ("category", _S),
        ("subcategory", _S),
        ("maintenance", _S),
        ("cost", _L),
        ("product_line", _S),
        ("start_date", _DATE),
    ),
    "dim_customers": _struct(
        ("customer_key", _L),
        ("customer_id", _L),
        ("customer_number", _S),
        ("first_name", _S),
        ("last_name", _S),
        ("country", _S),
        ("marital_status", _S),
        ("gender", _S),
        ("birthdate", _DATE),
        ("create_date", _DATE),
    ),
    "epidemic_daily": _struct(
        ("iso_code", _S),
        ("continent", _S),
        ("location", _S),
        ("date", _TS),
        ("population", _D),
        ("total_cases", _D),
        ("new_cases", _D),
        ("total_deaths", _D),
        ("new_deaths", _D),
        ("new_vaccinations", _S),
        ("total_vaccinations", _D),
    ),
    "housing_sales": _struct(
        ("unique_id", _L),
        ("parcel_id", _S),
        ("land_use", _S),
        ("property_address", _S),
        ("sale_date", _TS),
        ("sale_price", _L),
        ("legal_reference", _S),
        ("sold_as_vacant", _S),
        ("owner_name", _S),
        ("owner_address", _S),
        ("acreage", _D),
        ("tax_district", _S),
        ("land_value", _L),
        ("building_value", _L),
        ("total_value", _L),
        ("year_built", _I),
        ("bedrooms", _I),
        ("full_bath", _I),
        ("half_bath", _I),
    ),
    "intraday_attendance": _struct(
        ("row_id", _L),
        ("team_id", _L),
        ("employee_id", _L),
        ("employee_name", _S),
        ("work_date", _DATE),
        ("shift_start", _TS),
        ("scheduled_minutes", _I),
        ("absent_minutes", _I),
        ("absence_rate", _D),
    ),
    "attendance_log": _struct(
        ("row_id", _L),
        ("employee_id", _L),
        ("team_id", _L),
        ("work_date", _DATE),
        ("status", _S),
        ("validation", _S),
        ("validated_by", _S),
        ("note", _S),
    ),
    "report_settings": _struct(
        ("team_id", _L),
        ("manager_name", _S),
        ("mail_to", _S),
        ("mail_cc", _S),
        ("subject", _S),
        ("body", _S),
        ("signature", _S),
    ),
}


def schema_of(table: str) -> T.StructType:
    """Declared schema of a raw table, by name."""
    try:
        return SCHEMAS[table]
    except KeyError:
        raise KeyError(f"no declared schema for table {table!r}") from None
