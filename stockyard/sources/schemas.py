"""Declared schemas of the input logs, dictionaries and published reports.

Reading with a declared schema (instead of inferring one) keeps every job on
the same types whatever the files say, lets Parquet prune to the projected
columns, and fails fast when a file's type cannot be read as declared.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DoubleType,
                               IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

L, I, S, D, TS = LongType(), IntegerType(), StringType(), DateType(), TimestampNTZType()


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ORDER_LOG = _schema(("log_id", L), ("position_id", L), ("item_id", L), ("status_id", L),
                    ("dt", TS), ("delivery_dt", D), ("is_marketplace", I))
ITEM_PLACES = _schema(("item_id", L), ("mx", L), ("dt", TS), ("isdeleted", I))
ITEM_STATES = _schema(("item_id", L), ("state_id", S), ("dt", TS))
OPERATIONS = _schema(("item_id", L), ("employee_id", L), ("prodtype_id", L), ("dt", TS),
                     ("load_dt", TS))
TURNSTILE = _schema(("employee_id", L), ("office_id", L), ("dt", TS), ("is_in", I),
                    ("load_dt", TS))
DIM_PLACE = _schema(("mx", L), ("mx_type_id", L))
DIM_EMPLOYEE = _schema(("employee_id", L), ("department_id", L))
DIM_DEPARTMENT = _schema(("department_id", L), ("parent_department_id", L), ("name", S))
DIM_PRODTYPE = _schema(("prodtype_id", L), ("ProdTypePart_id", L), ("name", S))

INPUTS: dict[str, StructType] = {
    "order_log": ORDER_LOG,
    "item_places": ITEM_PLACES,
    "item_states": ITEM_STATES,
    "operations": OPERATIONS,
    "turnstile": TURNSTILE,
    "dim_place": DIM_PLACE,
    "dim_employee": DIM_EMPLOYEE,
    "dim_department": DIM_DEPARTMENT,
    "dim_prodtype": DIM_PRODTYPE,
}

# Dictionaries and the name of their key column (always the first column).
DICTIONARY_KEYS: dict[str, str] = {
    "dim_place": "mx",
    "dim_employee": "employee_id",
    "dim_department": "department_id",
    "dim_prodtype": "prodtype_id",
}

POSITION_STATE = _schema(("item_id", L), ("position_id", L), ("status_id", L), ("dt", TS),
                         ("dt_start", TS), ("delivery_dt", D))
POSITIONS_WITH_PLACE = _schema(("item_id", L), ("position_id", L), ("status_id", L), ("mx", L),
                               ("dt", TS), ("dt_start", TS), ("delivery_dt", D))
ORDER_STAGE_REPORT = _schema(("item_id", L), ("position_id", L), ("mx", L), ("stage", L),
                             ("dt_stage", TS), ("delivery_dt", D))
SHIFTS = _schema(("employee_id", L), ("office_id", L), ("dt_smena_start", TS),
                 ("dt_smena_end", TS))
LONG_SHIFT_REPORT = _schema(("employee_id", L), ("office_id", L), ("dt_smena_start", TS),
                            ("parent2_dept_id", L), ("prodtype_id", L), ("diff_h", L),
                            ("avg_smena_duration", DoubleType()), ("ProdTypePart_id", L),
                            ("qty_opers", L), ("dt_last_load", TS))
ITEM_PLACE = _schema(("item_id", L), ("mx", L), ("dt_max", TS))
PRESENCE = _schema(("employee_id", L), ("last_dt", TS), ("last_is_in", I))
OPERATIONS_PER_MINUTE = _schema(("minute", TS), ("prodtype_id", L), ("operations", L))
LONG_SHIFT_ALERTS = _schema(("employee_id", L), ("dt_smena_start", TS), ("office_id", L),
                            ("diff_h", L), ("dept_id", L), ("parent_dept_id", L),
                            ("parent2_dept_id", L))

__all__ = ["INPUTS", "DICTIONARY_KEYS"] + [name for name in dir() if name.isupper()]
