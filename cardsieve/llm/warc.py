"""Parse WARC records (ISO 28500) and canonicalize their URLs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    instr,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    when,
)

_BLANK_LINE = "\r\n\r\n"
# Query parameters used only for traffic attribution.
_TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
_URL_PATTERN = (
    r"^(?:([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#]*))?([^?#]*)(?:\?([^#]*))?"
)


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Parse the binary ``record`` column, whose values start at the ``WARC/`` version line.

    Returns ``record_id``, ``warc_type``, ``profile``, ``url`` and ``fetched_at``, plus the
    ``status``, ``headers`` (ordered name/value pairs) and ``payload`` of any HTTP response.
    Missing or malformed fields are null. Without an HTTP response, the payload is the whole block.
    """

    def extract_head(message_col: str) -> Column:
        return substring_index(col(message_col).cast("string"), _BLANK_LINE, 1)

    def get_body_start(head_col: str) -> Column:
        return octet_length(head_col) + len(_BLANK_LINE) + 1

    def get_field(name: str) -> Column:
        value = regexp_extract("warc_head", rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)
        return nullif(btrim(value, lit("<> \t")), lit(""))

    length = coalesce(
        get_field("Content-Length").try_cast("int"), octet_length("record")
    )
    status = regexp_extract("http_head", r"^HTTP/[0-9.]+ +([0-9]{3})\b", 1).try_cast(
        "int"
    )
    split_records = (
        raw_records.select("record", extract_head("record").alias("warc_head"))
        .select(
            "warc_head",
            substring("record", get_body_start("warc_head"), length).alias("block"),
        )
        .withColumn("http_head", extract_head("block"))
        .withColumn("status", status)
        # The generator blocks predicate pushdown, which would parse each record again.
        .select(inline(array(struct("*"))))
    )
    is_http = col("status").isNotNull()
    body = substring("block", get_body_start("http_head"), octet_length("block"))
    return split_records.select(
        get_field("WARC-Record-ID").alias("record_id"),
        lower(get_field("WARC-Type")).alias("warc_type"),
        get_field("WARC-Profile").alias("profile"),
        get_field("WARC-Target-URI").alias("url"),
        get_field("WARC-Date").try_cast("timestamp").alias("fetched_at"),
        "status",
        when(is_http, _parse_headers(col("http_head"))).alias("headers"),
        when(is_http, body).otherwise(col("block")).alias("payload"),
    )


def _parse_headers(head: Column) -> Column:
    def parse_line(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(
            trim(substring_index(line, ":", 1)).alias("name"), value.alias("value")
        )

    unfolded = regexp_replace(head, r"\r?\n[ \t]+", " ")
    return transform(
        regexp_extract_all(unfolded, lit(r"\n([^:\r\n]+:[^\r\n]*)")), parse_line
    )


def get_header(headers: str | Column, name: str) -> Column:
    """Return the value of the first header matching ``name`` (case-insensitive), or null."""
    matches = F.filter(headers, lambda header: lower(header["name"]) == name.lower())
    return get(matches, 0)["value"]


def canonical_url(url: str | Column) -> Column:
    """Return the canonical form of a URL, or null if it is null or blank.

    Lowercases the scheme and host; removes user info, the default port, the fragment and tracking
    parameters; sorts the remaining parameters; and replaces an empty path with a slash.
    """
    scheme, host, path, query = (
        regexp_extract(trim(url), _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    origin = lower(concat(scheme, host))
    origin = regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    params = F.filter(
        split(query, "&"), lambda param: ~param.rlike(f"^$|{_TRACKING_PARAMETER}")
    )
    base_url = concat(origin, regexp_replace(path, "^$", "/"))
    normalized = concat_ws("?", base_url, array_join(sort_array(params), "&"))
    return when(trim(url) != "", regexp_replace(normalized, r"^([^?]*)\?$", "$1"))
