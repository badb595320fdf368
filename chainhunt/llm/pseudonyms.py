"""Format-preserving pseudonyms for personal data in texts.

Addresses, account numbers and dates are recognised, validated and replaced by
others of the same format: a keyed Feistel network permutes all values that a
format allows. The same value becomes the same pseudonym in every document, so
records stay linked, and a pseudonym passes the same validation as the original.
Everything is a SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# Kinds of personal data and how they are written, tried in this order at each place.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]+\.){1,126}[A-Za-z]{2,24}",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ip": r"(?<![0-9A-Za-z.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9A-Za-z]|\.[0-9])",
    "date": r"(?<![0-9A-Za-z./-])(?:[0-9]{4}([-/.])[0-9]{2}\1[0-9]{2}|[0-9]{2}([-/.])[0-9]{2}\2[0-9]{4})"
            r"(?:(?=T[0-9]{2})|(?![0-9A-Za-z]|[-/.][0-9]))",
    "ssn": r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z]|-[0-9])",
    "card": r"(?<![0-9A-Za-z])[0-9](?:[\x20-]?[0-9]){12,18}(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z+])(?:\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{1,5}\)|[0-9]{1,5})(?:[\x20.-]?[0-9]{2,5}){1,4}"
             r"|(?:1[\x20.-])?(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[\x20.-][0-9]{4})(?![0-9A-Za-z])",
}


def _numbered(patterns: dict[str, str]) -> str:
    """One pattern for all kinds; back references are renumbered for their place in it."""
    out, groups = [], 0
    for p in patterns.values():
        own = p.count("([-/.])")
        for k in range(own, 0, -1):
            p = p.replace(f"\\{k}", f"\\{k + groups}")
        out.append(p)
        groups += own
    return "|".join(out)


ANY = _numbered(PATTERNS)

# Countries by the length of their account numbers.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
# Usual layouts of the numbers that carry check digits, wherever a group of characters begins.
LAYOUTS = {
    "iban": ("|".join(rf"(?:{names.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf"\x20?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
                      for n, names in IBAN_LENGTHS.items()),),
    "card": (r"[0-9]{4}(?:[\x20-]?[0-9]{4}){3}", r"[0-9]{4}[\x20-]?[0-9]{6}[\x20-]?[0-9]{5}", r"[0-9]{4}[\x20-]?[0-9]{6}[\x20-]?[0-9]{4}",
             r"[0-9]{4}(?:[\x20-]?[0-9]{3}){3}"),
}


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), lambda v: use(v)), 1)


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)


def feistel(value: Column, left: Column, right: Column, kind: Column, key: str) -> Column:
    """Keyed permutation of the integers 0 .. left x right - 1.

    The value is split into a part below ``left`` and one below ``right``, and each in
    turn is shifted by a keyed hash of the other, modulo its own range. Every round can
    be undone, so different values never meet.
    """
    def shift(round_: Column, other: Column) -> Column:
        return F.conv(F.substring(_digest(key, kind, left, right, round_, other), 1, 15), 16, 10).cast("long")

    def step(s: Column, i: Column) -> Column:
        first = i % 2 == 0
        return F.struct(F.when(first, (s["l"] + shift(i, s["r"])) % left).otherwise(s["l"]).alias("l"),
                        F.when(first, s["r"]).otherwise((s["r"] + shift(i, s["l"])) % right).alias("r"))

    start = F.struct(_quotient(value, right).alias("l"),
                     (value % right).alias("r"))
    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), start, step, lambda s: s["l"] * right + s["r"])


def _quotient(value: Column, by: Column | int) -> Column:
    """Whole-number quotient; a double would lose digits of long numbers."""
    return F.call_function("div", value, by if isinstance(by, Column) else F.lit(by))


def _ten(digits: Column) -> Column:
    return F.rpad(F.lit("1"), digits.cast("int") + 1, F.lit("0")).cast("long")


def permute_digits(digits: Column, kind: Column, key: str) -> Column:
    """Permute the decimal strings of one length, up to 18 digits; a single digit stays."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    return F.when(n < 2, digits).otherwise(F.lpad(feistel(digits.cast("long"), _ten(half), _ten(n - half), kind, key).cast("string"), n, "0"))


def _luhn(digits: Column) -> Column:
    """Luhn sum of a digit string, whose last digit counts once."""
    chars = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.struct(c.cast("int").alias("d"), (i % 2).alias("odd")))
    return F.aggregate(chars, F.lit(0), lambda t, c: t + F.when(c["odd"] == 1, c["d"] * 2 - F.when(c["d"] > 4, 9).otherwise(0)).otherwise(c["d"]))


def _mod97(account: Column) -> Column:
    """Remainder by 97 of an account number whose letters count 10 to 35."""
    return F.aggregate(F.split(account, ""), F.lit(0), lambda r, c: F.when(
        c.rlike("[0-9]"), (r * 10 + F.ascii(c) - 48) % 97).otherwise((r * 100 + F.ascii(c) - 55) % 97))


def _refill(original: Column, fill: Column) -> Column:
    """Put the characters of ``fill`` in the place of the letters and digits of ``original``, one by one."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))

    def add(s: Column, c: Column) -> Column:
        own = c.rlike("[A-Za-z0-9]")
        return F.struct(F.concat(s["out"], F.when(own, F.substring(fill, s["next"], F.lit(1))).otherwise(c)).alias("out"),
                        (s["next"] + own.cast("int")).alias("next"))

    return F.aggregate(F.split(original, ""), start, add, lambda s: s["out"])


def _email(text: Column, key: str) -> Column:
    """Another mailbox, and another domain under a name reserved for examples; case makes no difference."""
    parts = F.split(F.lower(text), "@")
    return F.concat(F.lit("u"), F.substring(_digest(key, F.lit("mailbox"), F.lower(text)), 1, 12), F.lit("@d"),
                    F.substring(_digest(key, F.lit("domain"), F.element_at(parts, 2)), 1, 8), F.lit(".example"))


def _valid_iban(text: Column) -> Column:
    return let(F.replace(text, F.lit(" "), F.lit("")), lambda plain: _mod97(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))) == 1)


def _iban(text: Column, key: str) -> Column:
    """Permute up to 16 trailing digits of the account and compute the check digits anew."""
    def build(plain: Column) -> Column:
        tail = F.regexp_extract(F.substring(plain, 5, 40), "([0-9]{0,16})$", 1)
        head = F.substring(plain, F.lit(5), F.length(plain) - 4 - F.length(tail))
        return let(F.concat(head, permute_digits(tail, F.lit("iban"), key)), lambda account: F.concat(
            F.substring(plain, 1, 2), F.lpad((98 - _mod97(F.concat(account, F.substring(plain, 1, 2), F.lit("00")))).cast("string"), 2, "0"), account))

    return let(F.replace(text, F.lit(" "), F.lit("")), lambda plain: F.when(_valid_iban(plain), _refill(text, build(plain))))


def _ip(text: Column, key: str) -> Column:
    parts = F.transform(F.split(text, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n * 256 + p)
    half = F.lit(65536).cast("long")
    return F.when(F.forall(parts, lambda p: p < 256), let(feistel(number, half, half, F.lit("ip"), key), lambda n: F.concat_ws(
        ".", *[F.shiftright(n, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)])))


# Days of a century and two factors of their number: 1900 to 1999, then 2000 to 2099.
CENTURIES = (("1900-01-01", 92, 397), ("2000-01-01", 75, 487))


def _date(text: Column, key: str) -> Column:
    """Another day of the same century in the same layout; of 03/04/1990, the month comes first if it can."""
    mark = F.regexp_extract(text, "([-/.])", 1)
    number = F.replace(text, mark, F.lit("-"))
    layouts = ("yyyy-MM-dd", "MM-dd-yyyy", "dd-MM-yyyy")

    def moved(day: Column) -> Column:
        out = F.lit(None).cast("date")
        for first, left, right in CENTURIES:
            index = F.datediff(day, F.to_date(F.lit(first))).cast("long")
            other = feistel(index, F.lit(left).cast("long"), F.lit(right).cast("long"), F.lit("date" + first[:2]), key)
            out = F.when((index >= 0) & (index < left * right), F.date_add(F.to_date(F.lit(first)), other.cast("int"))).otherwise(out)
        return out

    def read(layout: str) -> Column:
        return F.try_to_timestamp(number, F.lit(layout)).cast("date")

    iso = text.rlike("^[0-9]{4}")
    dotted = mark == "."  # day first, as where dots are used
    month_first = ~iso & ~dotted & read(layouts[1]).isNotNull()
    layout = F.when(iso, layouts[0]).when(month_first, layouts[1]).otherwise(layouts[2])
    day = F.when(iso, read(layouts[0])).when(month_first, read(layouts[1])).otherwise(read(layouts[2]))

    def write(d: Column) -> Column:
        return F.when(layout == layouts[0], F.date_format(d, layouts[0])).when(layout == layouts[1], F.date_format(d, layouts[1])).otherwise(
            F.date_format(d, layouts[2]))

    return let(moved(day), lambda d: F.replace(write(d), F.lit("-"), mark))


def _ssn(text: Column, key: str) -> Column:
    """Areas 001 to 899 but 666, groups 01 to 99 and serials 0001 to 9999 are valid."""
    area, group, serial = (F.substring(text, at, n).cast("long") for at, n in ((1, 3), (5, 2), (8, 4)))
    index = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9999 + serial - 1
    valid = (area > 0) & (area < 900) & (area != 666) & (group > 0) & (serial > 0)

    def write(n: Column) -> Column:
        block = _quotient(n, 9999)
        place = _quotient(block, 99)
        parts = ((place + F.when(place >= 665, 2).otherwise(1), 3), (block % 99 + 1, 2), (n % 9999 + 1, 4))
        return F.concat_ws("-", *[F.lpad(p.cast("string"), w, "0") for p, w in parts])

    return F.when(valid, let(feistel(index, F.lit(898 * 99).cast("long"), F.lit(9999).cast("long"), F.lit("ssn"), key), write))


def _valid_card(text: Column) -> Column:
    return _luhn(F.regexp_replace(text, "[^0-9]", "")) % 10 == 0


def _card(text: Column, key: str) -> Column:
    """Keep the first digit, permute the others and compute the Luhn digit anew."""
    def build(plain: Column) -> Column:
        middle = permute_digits(F.substring(plain, F.lit(2), F.length(plain) - 2), F.lit("card"), key)
        return let(F.concat(F.substring(plain, 1, 1), middle), lambda body: F.concat(
            body, ((10 - _luhn(F.concat(body, F.lit("0"))) % 10) % 10).cast("string")))

    return let(F.regexp_replace(text, "[^0-9]", ""), lambda plain: F.when(_valid_card(plain), _refill(text, build(plain))))


def _phone(text: Column, key: str) -> Column:
    """Keep country and area code and permute the last seven digits."""
    return let(F.regexp_replace(text, "[^0-9]", ""), lambda plain: F.when(F.length(plain).between(8, 15), _refill(text, F.concat(
        F.substring(plain, F.lit(1), F.length(plain) - 7), permute_digits(F.substring(plain, -7, 7), F.lit("phone"), key)))))


WRITERS = {"email": _email, "iban": _iban, "ip": _ip, "date": _date, "ssn": _ssn, "card": _card, "phone": _phone}


def _checked_numbers(text: Column) -> Column:
    """Account and card numbers in ``text`` whose check digits are right, longest first.

    A number may stand next to other digits or capitals (an expiry date, a bank code), so
    besides the longest matches, the usual layouts are tried from every group on.
    """
    found = []
    for kind, valid in (("iban", _valid_iban), ("card", _valid_card)):
        longest = F.filter(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda hit: hit.rlike(f"^(?:{PATTERNS[kind]})$"))
        inner = [F.regexp_extract_all(text, F.lit(f"(?<![0-9A-Za-z])(?=({p})(?![0-9A-Za-z]))"), F.lit(1)) for p in LAYOUTS[kind]]
        numbers = F.filter(F.array_distinct(F.concat(longest, *inner)), valid)
        found.append(F.when(text.rlike(PATTERNS[kind]), numbers).otherwise(F.array().cast("array<string>")))
    by_length = F.array_sort(F.transform(F.concat(*found), lambda n: F.struct((-F.length(n)).alias("order"), n.alias("number"))))
    return F.transform(by_length, lambda n: n["number"])


def _scan_pattern(numbers: Column) -> Column:
    """Pattern for all kinds that takes only these account and card numbers, so that a wrong one hides nothing inside it."""
    rest = _numbered({kind: p for kind, p in PATTERNS.items() if kind not in ("email", *LAYOUTS)})
    checked = F.when(F.size(numbers) > 0, F.concat(F.lit("(?<![0-9A-Za-z])(?:"), F.array_join(numbers, "|"), F.lit(")(?![0-9A-Za-z])|"))).otherwise("")
    return F.concat(F.lit(PATTERNS["email"] + "|"), checked, F.lit(rest))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal data in ``text`` and add ``personal``: what was replaced, as array<struct<kind, pseudonym>>.

    ``key`` selects the permutation: keep it secret and the same for all tables that
    shall stay linked. It is part of the query plan, so keep plans and event logs
    private too. Numbers that fail their checks (Luhn and IBAN digits, calendar dates,
    address ranges) stay as they are, and so does all other text. A null text stays
    null and has no replacements. An existing column ``personal`` is replaced.
    """
    def replaced(hit: Column) -> Column:
        options = []
        for kind, write in WRITERS.items():
            options.append(F.when(hit.rlike(f"^(?:{PATTERNS[kind]})$"), F.struct(
                F.lit(kind).alias("kind"), write(hit, key).alias("pseudonym"))))
        found = F.array(*options)
        return F.struct(hit.alias("hit"), F.element_at(F.concat(F.filter(found, lambda o: o["pseudonym"].isNotNull()), F.array(
            F.lit(None).cast("struct<kind:string,pseudonym:string>"))), 1).alias("new"))

    whole = F.col(text)
    some = whole.rlike("[0-9@]") & whole.rlike(ANY)
    out = docs.withColumn("_numbers", F.when(some, _checked_numbers(whole))).withColumn("_pattern", F.when(some, _scan_pattern(F.col("_numbers"))))
    out = out.withColumn("_found", F.transform(F.regexp_extract_all(whole, F.col("_pattern"), F.lit(0)), replaced))
    turns = F.arrays_zip(F.split(whole, F.col("_pattern"), -1).alias("gap"), F.col("_found").alias("found"))
    joined = F.array_join(F.transform(turns, lambda t: F.concat(t["gap"], F.coalesce(
        t["found"]["new"]["pseudonym"], t["found"]["hit"], F.lit("")))), "")
    personal = F.transform(F.filter("_found", lambda f: f["new"].isNotNull()), lambda f: f["new"])
    return (out.withColumn("personal", F.coalesce(personal, F.array().cast("array<struct<kind:string,pseudonym:string>>")))
            .withColumn(text, F.when(F.size("personal") > 0, joined).otherwise(whole)).drop("_numbers", "_pattern", "_found"))
