"""Indicator-of-compromise extraction and base64 command decoding, as native expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhunt.functions.lookup import known_hashes
from chainhunt.functions.rules import KEY_NAMES

# Webshell page names: 'spinstall', any number of digits in any script, '.aspx',
# ignoring case (Java regex; (?U) makes \d and case folding Unicode-aware).
WEBSHELL_PATH_REGEX = r"(?iU)spinstall\d*\.aspx"
# Second webshell name, matched on the lower-cased path.
WEBSHELL_PATH_NAME = "xxx.aspx"
# Script dropped by key-theft tooling, matched on the lower-cased path.
KEY_THEFT_SCRIPT = "debug_dev.js"
# Tunnel service named in a C2 indicator (case-sensitive substring).
C2_TUNNEL_NAME = "ngrok-free.app"

# Base64 token in a command line: a run of at least 40 alphabet characters and
# up to two '=' of padding.
BASE64_TOKEN_REGEX = r"[A-Za-z0-9+/]{40,}={0,2}"
# Indicators looked for in decoded commands (lower-cased text).
DECODED_INDICATORS = ("spinstall", "machinekey", "layouts")
# Length of the decoded text that is kept.
DECODED_KEEP_CHARS = 500


def with_hash_names(df: DataFrame, ioc_hashes: DataFrame, hash_col: str = "hash", out_col: str = "hash_name") -> DataFrame:
    """Attach the webshell name of a known hash, matched on the lower-cased hash."""
    names = (
        known_hashes(ioc_hashes).select(F.col("file_hash").alias("_ioc_hash"), F.col("webshell_name").alias(out_col))
    )
    return df.join(names, F.lower(df[hash_col]) == names["_ioc_hash"], "left").drop("_ioc_hash")


def webshell_indicators(path: Column, hash_: Column, hash_name: Column) -> Column:
    """Ordered webshell indicators of one record, duplicates kept, never NULL."""
    by_pattern = F.when(path.rlike(WEBSHELL_PATH_REGEX), path)
    by_name = F.when(F.lower(path).contains(WEBSHELL_PATH_NAME), path)
    by_hash = F.when(
        hash_name.isNotNull(), F.concat(hash_name, F.lit(" (hash: "), F.substring(hash_, 1, 8), F.lit("...)"))
    )
    return F.array_compact(F.array(by_pattern, by_name, by_hash))


def c2_indicators(url: Column) -> Column:
    """The URL or address when it names the tunnel service, else an empty list."""
    return F.array_compact(F.array(F.when(url.contains(C2_TUNNEL_NAME), url)))


def key_theft_indicator(path: Column, command: Column) -> Column:
    """True when the path holds the key-theft script or the command names a machine key."""
    by_cmd = command.contains(KEY_NAMES[0])
    for key in KEY_NAMES[1:]:
        by_cmd = by_cmd | command.contains(key)
    return F.coalesce(F.lower(path).contains(KEY_THEFT_SCRIPT), F.lit(False)) | F.coalesce(by_cmd, F.lit(False))


def ioc_document(webshells: Column, c2: Column, key_theft: Column) -> Column:
    """Compact JSON indicator document with keys in their published order."""
    return F.to_json(
        F.struct(
            webshells.alias("webshells"),
            F.array().cast("array<string>").alias("suspicious_paths"),
            c2.alias("c2_indicators"),
            key_theft.alias("key_theft"),
        )
    )


def _decode_token(token: Column) -> Column:
    """Decode one base64 token like a lenient decoder: the body needs its full
    padding, a body of length 4k+1 never decodes, and invalid UTF-8 bytes are dropped."""
    body = F.regexp_replace(token, "=+$", "")
    n = F.length(body)
    pads = F.length(token) - n
    need = (F.lit(4) - n % 4) % 4
    padded = F.concat(body, F.repeat(F.lit("="), need))
    raw = F.try_to_binary(padded, F.lit("base64"))
    # Bytes become text unchecked, invalid sequences turn into U+FFFD, which is removed.
    text = F.regexp_replace(F.make_valid_utf8(raw.cast("string")), "\ufffd", "")
    return F.when((pads >= need) & (n % 4 != 1), text)


def decoded_command(command: Column) -> Column:
    """First 500 characters of the first base64 token in ``command`` whose decoded,
    lower-cased text names a webshell, machine key or layouts folder; else NULL."""
    tokens = F.regexp_extract_all(command, F.lit(BASE64_TOKEN_REGEX), 0)
    decoded = F.transform(tokens, _decode_token)

    def matches(d: Column) -> Column:
        low = F.lower(d)
        hit = low.contains(DECODED_INDICATORS[0])
        for ind in DECODED_INDICATORS[1:]:
            hit = hit | low.contains(ind)
        return d.isNotNull() & hit

    first = F.try_element_at(F.filter(decoded, matches), F.lit(1))
    return F.substring(first, 1, DECODED_KEEP_CHARS)
