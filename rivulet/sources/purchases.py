"""Typed ingest of the purchase log's JSON payloads, with a reject table.

Each payload is parsed once into Spark's VARIANT type, which keeps every
value's JSON token type. A payload is accepted when it is one complete JSON
object using only the ten purchase fields, where:

* string fields hold a JSON string or null (a missing field gives null);
* ``quantity`` holds an integer and ``price`` a number, either as a JSON number
  or as a string holding one, that a 32-bit integer or a finite double can hold (missing or null gives 0);
* ``purchaseDate`` is null or ISO-8601 date-time text with milliseconds and
  an offset, ``Z`` or no offset (read as UTC).

An object that names a field twice is not accepted (``bad_json``).

Every other row goes to the rejects with a reason: ``null_payload``,
``bad_json`` (not one complete JSON object) or ``bad_field``. Rejects keep the
payload's length but never the payload, which may hold a card number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# the ten purchase fields, in record order, with their types
STRING_FIELDS = ["firstName", "lastName", "customerId", "creditCardNumber", "itemPurchased", "department"]
PURCHASE_FIELDS = STRING_FIELDS + ["quantity", "price", "purchaseDate", "zipCode"]
ALL_STRING_FIELDS = STRING_FIELDS + ["zipCode"]

_INT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_NUMBER_TYPES = _INT_TYPES + ["FLOAT", "DOUBLE"]
_INTEGER_TEXT = r"^-?[0-9]+\z"
_NUMBER_TEXT = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})?\z"
_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def decode_purchases(log: DataFrame, payload: str = "payload") -> DataFrame:
    """Every log row with ``reason`` (null when accepted), ``payload_length`` and
    the ten typed fields (null for rejected rows). The payload column is dropped.

    The decode runs in three layered projections so that each payload is
    parsed once and each field read once: parse, read every field's token
    type and text, then judge. It ends in a one-row ``inline`` of the decoded
    fields so that filters on ``reason`` placed by callers stay above the
    decode instead of being pushed into the scan, where they would repeat the
    parse per check; filters on the log's own columns still reach the scan.
    """
    base = [c for c in log.columns if c != payload]
    p = F.col(payload)
    parsed = log.select(*base, p.alias("_p"), F.try_parse_json(p).alias("_v"),
                        F.json_object_keys(p).alias("_keys"))

    v = F.col("_v")
    read = parsed.select(
        *base, "_p", "_v", "_keys",
        *[F.schema_of_variant(F.variant_get(v, f"$.{f}", "variant")).alias(f"_t_{f}") for f in PURCHASE_FIELDS],
        *[F.variant_get(v, f"$.{f}", "string").alias(f"_s_{f}") for f in PURCHASE_FIELDS],
        F.try_variant_get(v, "$.quantity", "int").alias("_n_quantity"),
        F.try_variant_get(v, "$.price", "double").alias("_n_price"))

    def t(f: str) -> Column:
        return F.col(f"_t_{f}")

    def s(f: str) -> Column:
        return F.col(f"_s_{f}")

    def absent(f: str) -> Column:
        return t(f).isNull() | (t(f) == "VOID")

    pc = F.col("_p")
    # The parser stops after the first value. Text behind it breaks the payload as the only item of a list
    # or as the only field of an object; an object without inner braces needs no such test.
    in_list, in_field = F.concat(F.lit("["), pc, F.lit("]")), F.concat(F.lit('{"v":'), pc, F.lit("}"))
    whole = F.when(pc.rlike(r"^[ \t\r\n]*\{[^{}]*\}[ \t\r\n]*\z"), True).otherwise(
        (F.json_array_length(in_list) == 1) & (F.json_object_keys(in_field) == F.array(F.lit("v"))))
    is_object = v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT<") & whole
    checks = [F.size(F.array_except(F.col("_keys"), F.array(*[F.lit(f) for f in PURCHASE_FIELDS]))) == 0]
    checks += [absent(f) | (t(f) == "STRING") for f in ALL_STRING_FIELDS]

    q_text = s("quantity")
    checks.append(absent("quantity") | (t("quantity").isin(*_INT_TYPES) & F.col("_n_quantity").isNotNull()) | (
        (t("quantity") == "STRING") & q_text.rlike(_INTEGER_TEXT) & q_text.try_cast("int").isNotNull()))
    quantity = (F.when(absent("quantity"), F.lit(0)).when(t("quantity") == "STRING", q_text.try_cast("int"))
                .otherwise(F.col("_n_quantity")))

    p_text = s("price")
    checks.append(absent("price") | t("price").isin(*_NUMBER_TYPES) | t("price").startswith("DECIMAL") | (
        (t("price") == "STRING") & p_text.rlike(_NUMBER_TEXT)))
    price = (F.when(absent("price"), F.lit(0.0)).when(t("price") == "STRING", p_text.try_cast("double"))
             .otherwise(F.col("_n_price")))
    checks.append(F.abs(price) < float("inf"))  # 1e400 is a JSON number but no double

    d_text = s("purchaseDate")
    d_full = F.when(d_text.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})\z"), d_text).otherwise(F.concat(d_text, F.lit("Z")))
    d_parsed = F.try_to_timestamp(d_full, F.lit(_DATE_FORMAT))
    checks.append(absent("purchaseDate") | (
        (t("purchaseDate") == "STRING") & d_text.rlike(_DATE_TEXT) & d_parsed.isNotNull()))
    purchase_date = F.when(absent("purchaseDate"), F.lit(None).cast("timestamp")).otherwise(d_parsed)

    fields_ok = F.lit(True)
    for c in checks:
        fields_ok = fields_ok & F.coalesce(c, F.lit(False))
    reason = (F.when(pc.isNull(), F.lit("null_payload"))
              .when(~F.coalesce(is_object, F.lit(False)), F.lit("bad_json"))
              .when(~fields_ok, F.lit("bad_field")))

    values = {f: s(f) for f in ALL_STRING_FIELDS}
    values.update(quantity=quantity.cast("int"), price=price.cast("double"), purchaseDate=purchase_date)
    judged = read.select(*base, reason.alias("reason"), F.length(pc).cast("int").alias("payload_length"),
                         *[values[f].alias(f) for f in PURCHASE_FIELDS])
    ok = F.col("reason").isNull()
    row = F.struct(F.col("reason"), F.col("payload_length"),
                   *[F.when(ok, F.col(f)).alias(f) for f in PURCHASE_FIELDS])
    return judged.select(*base, F.inline(F.array(row)))


def accepted(decoded: DataFrame) -> DataFrame:
    """Accepted purchases: ``seq``, ``ts`` and the ten typed fields."""
    return decoded.where(F.col("reason").isNull()).select("seq", "ts", *PURCHASE_FIELDS)


def rejected(decoded: DataFrame) -> DataFrame:
    """Rejected rows with their reason and payload length; never the payload."""
    return decoded.where(F.col("reason").isNotNull()).select("seq", "ts", "reason", "payload_length")
