"""The JSON wire format of the logs, decoded and encoded with built-in expressions.

Producers format values inconsistently, so every field is read as a string and then validated against its type.
This accepts quoted numbers and both date formats, and distinguishes invalid values from missing ones.
"""

from __future__ import annotations

import operator
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    struct,
    to_json,
    try_to_timestamp,
    when,
)

from tilltape.functions.numbers import finite_or_null, zero_if_null


class Field(NamedTuple):
    """A mapping from a JSON field to a column name and SQL type."""

    name: str
    column: str
    type: str


# Wire schemas, with the field names that producers and consumers use.
PURCHASE_FIELDS = (
    Field("firstName", "first_name", "string"),
    Field("lastName", "last_name", "string"),
    Field("customerId", "customer_id", "string"),
    Field("creditCardNumber", "credit_card_number", "string"),
    Field("itemPurchased", "item_purchased", "string"),
    Field("department", "department", "string"),
    Field("employeeId", "employee_id", "string"),
    Field("quantity", "quantity", "int"),
    Field("price", "price", "double"),
    Field("purchaseDate", "purchase_date", "timestamp"),
    Field("zipCode", "zip_code", "string"),
    Field("storeId", "store_id", "string"),
)
TRADE_FIELDS = (
    Field("symbol", "symbol", "string"),
    Field("sector", "sector", "string"),
    Field("industry", "industry", "string"),
    Field("shares", "shares", "int"),
    Field("sharePrice", "share_price", "double"),
    Field("customerId", "customer_id", "string"),
    Field("transactionTimestamp", "traded_at", "timestamp"),
    Field("purchase", "is_purchase", "boolean"),
)
QUOTE_FIELDS = (
    Field("price", "price", "double"),
    Field("symbol", "symbol", "string"),
)
PURCHASE_PATTERN_FIELDS = (
    Field("zipCode", "zip_code", "string"),
    Field("item", "item", "string"),
    Field("date", "purchase_date", "timestamp"),
    Field("amount", "amount", "double"),
)
REWARD_FIELDS = (
    Field("customerId", "member", "string"),
    Field("purchaseTotal", "purchase_total", "double"),
    Field("totalRewardPoints", "total_points", "bigint"),
    Field("currentRewardPoints", "current_points", "bigint"),
    Field("daysFromLastPurchase", "days_from_last_purchase", "int"),
)

# A purchase missing any of these cannot be masked, routed, audited or keyed.
REQUIRED_ROUTING_COLUMNS = (
    "credit_card_number",
    "department",
    "employee_id",
    "purchase_date",
)

# Decode statuses in order of precedence. A record gets the first one that applies.
EMPTY = "empty"
BAD_JSON = "bad_json"
BAD_VALUE = "bad_value"
MISSING_FIELD = "missing_field"
OK = "ok"

# Dates are formatted like "Mar 4, 2024, 1:02:03 PM", in UTC unless this setting specifies another time zone. Some
# producers omit the comma after the year or put a narrow no-break space before "PM", and some send ISO-8601.
TIME_ZONE_SETTING = "spark.tilltape.wireZone"
_DATE_WRITE_FORMAT = "MMM d, yyyy, h:mm:ss a"
_DATE_READ_FORMAT = "MMM d, yyyy[,] h:mm:ss a VV"
_ENGLISH_DATE_PATTERN = (
    r"\A[A-Z][a-z]{2} \d{1,2}, \d{4},? \d{1,2}:\d\d:\d\d[ \u202f][AP]M\z"
)
_ISO_DATE_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_NUMBER_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
_NUMBER_PARTS_PATTERN = r"\A[+-]?(\d*)\.?(\d*)(?:[eE](.*))?\z"
_WHITESPACE = " \t\n\r\f\v"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DEFAULTS_BY_TYPE = {"int": 0, "bigint": 0, "double": 0.0, "boolean": False}

# Matches JSON numbers that the parser would normalize, such as 1.50 to 1.5.
_LOSSY_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:(?:\.\d+)?[eE][+-]?\d+|\.\d+)|-0"

# Appended to each payload before parsing. Random, so that producers cannot forge it.
_END_SENTINEL = uuid.uuid4().hex[:16]


def get_default_time_zone(spark: SparkSession) -> str:
    """Return the time zone used for dates that do not specify one."""
    return spark.conf.get(TIME_ZONE_SETTING, "Z")


def _parse_double(text: Column) -> Column:
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def _parse_integer(text: Column, sql_type: str) -> Column:
    """Parse an integer, including 2.0 and 2e3. Fractions are detected from the digits, since a double would round."""
    integer_part, fraction_part, exponent = (
        regexp_extract(text, _NUMBER_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    digit_count = length(rtrim(concat(integer_part, fraction_part), lit("0")))
    is_integer = (digit_count == 0) | (
        digit_count <= length(integer_part) + zero_if_null(exponent.try_cast("double"))
    )
    parsed_via_double = when(is_integer, text.try_cast("double").try_cast(sql_type))
    return when(
        text.rlike(_NUMBER_PATTERN),
        coalesce(text.try_cast(sql_type), parsed_via_double),
    )


def _parse_boolean(text: Column) -> Column:
    return when(text.isin("true", "false"), text == "true")


def _parse_timestamp(text: Column, time_zone: str) -> Column:
    zoned_text = concat(replace(text, lit("\u202f"), lit(" ")), lit(f" {time_zone}"))
    parsed_english = when(
        text.rlike(_ENGLISH_DATE_PATTERN),
        try_to_timestamp(zoned_text, lit(_DATE_READ_FORMAT)),
    )
    return parsed_english.when(
        text.rlike(_ISO_DATE_PATTERN), text.try_cast("timestamp")
    )


def _parse_value(text: Column, sql_type: str, time_zone: str) -> Column:
    """Parse ``text`` as ``sql_type``, returning null if it is invalid."""
    match sql_type:
        case "int" | "bigint":
            return _parse_integer(text, sql_type)
        case "double":
            return _parse_double(text)
        case "boolean":
            return _parse_boolean(text)
        case "timestamp":
            return _parse_timestamp(text, time_zone)
    return text


def _any(conditions: Sequence[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def _is_braced(text: Column) -> Column:
    return text.startswith("{") & text.endswith("}")


def _quote_lossy_numbers(body: Column, fields: Sequence[Field]) -> Column:
    """Quote the numbers that the parser would normalize, unless their field is read as a double anyway.

    A quote after a letter or digit closes a string, and if a colon follows, that string is a field name.
    """
    double_fields = (
        "|".join(f'"{field.name}"' for field in fields if field.type == "double")
        or "(?!)"
    )
    quoted = regexp_replace(
        body,
        rf'"(?<=\w")(?<!{double_fields})(\s*:\s*)({_LOSSY_NUMBER_PATTERN})(?=\s*[,}}])',
        '"$1"$2"',
    )
    # Few payloads contain such a number, and this approximate pre-check costs half as much as the replacement.
    return when(
        body.rlike(rf":(?<!(?:\d|{double_fields}):)\s*+(?:-0|-?\d++[.eE])"), quoted
    ).otherwise(body)


def _parse_payload(log: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add an ``_empty`` flag and ``_texts``, the fields as strings or null if the payload is not a JSON object."""
    payload, body = col("payload"), col("_body")
    # Trimming is slow, and few payloads need it.
    trimmed = when(_is_braced(payload), payload).otherwise(
        btrim(payload, lit(_WHITESPACE))
    )
    schema = "array<struct<{}>>".format(
        ", ".join(f"{field.name}: string" for field in fields)
    )
    # The parser stops after one value. An array that ends with the sentinel forces it to read any trailing content.
    wrapped = concat(
        lit("["),
        _quote_lossy_numbers(body, fields),
        lit(f',{{"{fields[0].name}":"{_END_SENTINEL}"}}]'),
    )
    objects = from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    parsed_df = log.withColumn("_body", trimmed).withColumns(
        {
            "_empty": coalesce(body, lit("")).isin("", "null"),
            "_objects": when(_is_braced(body), objects),
        }
    )
    # Filters cannot be pushed down through the generator, so they never make Spark parse a payload twice.
    is_single_object = get("_objects", 1)[fields[0].name] == _END_SENTINEL
    return parsed_df.withColumn(
        "_texts", explode_outer(when(is_single_object, F.slice("_objects", 1, 1)))
    )


def decode(
    log: DataFrame, fields: Sequence[Field], required: Sequence[str] = ()
) -> DataFrame:
    """Replace ``payload`` with a ``status`` and one typed column per field, in a batch or streaming DataFrame.

    The typed columns are null unless the status is ``ok``. Missing numbers default to 0 and missing
    booleans to false. A record that lacks a ``required`` column gets the status ``missing_field``.
    """
    raw_values = {field.column: col("_texts")[field.name] for field in fields}
    time_zone = get_default_time_zone(log.sparkSession)
    typed_df = _parse_payload(log, fields).withColumns(
        {
            field.column: _parse_value(raw_values[field.column], field.type, time_zone)
            for field in fields
        }
    )
    cast_columns = [field.column for field in fields if field.type != "string"]
    status = (
        when(col("_empty"), EMPTY)
        .when(col("_texts").isNull(), BAD_JSON)
        .when(
            _any(
                [
                    raw_values[column].isNotNull() & col(column).isNull()
                    for column in cast_columns
                ]
            ),
            BAD_VALUE,
        )
        .when(_any([col(column).isNull() for column in required]), MISSING_FIELD)
        .otherwise(OK)
    )
    is_ok = col("status") == OK
    values = [
        when(
            is_ok, coalesce(field.column, lit(_DEFAULTS_BY_TYPE.get(field.type)))
        ).alias(field.column)
        for field in fields
    ]
    return typed_df.withColumn("status", status).select(
        *log.drop("payload").columns, "status", *values
    )


def get_accepted_records(records: DataFrame) -> DataFrame:
    """Return the decoded records with status ``ok``."""
    return records.where(col("status") == OK).drop("status")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return each rejected record's offset and reason. The content is omitted as it may contain a card number."""
    return records.where(col("status") != OK).select(
        "seq", col("status").alias("reason")
    )


def encode(fields: Sequence[Field], time_zone: str = "Z") -> Column:
    """Serialize a row as a JSON object. Null fields are omitted, and timestamps are truncated to seconds."""
    record = struct(*(col(field.column).alias(field.name) for field in fields))
    options = {
        "timestampFormat": _DATE_WRITE_FORMAT,
        "timeZone": time_zone,
        "ignoreNullFields": "true",
    }
    return to_json(record, options)


def infer_fields(df: DataFrame) -> Sequence[Field]:
    """Return the wire schema with exactly the columns of ``df``, falling back to fields named after the columns."""
    for fields in (
        PURCHASE_FIELDS,
        TRADE_FIELDS,
        QUOTE_FIELDS,
        PURCHASE_PATTERN_FIELDS,
        REWARD_FIELDS,
    ):
        if {field.column for field in fields} == set(df.columns):
            return fields
    return [Field(column, column, sql_type) for column, sql_type in df.dtypes]
