"""Users and people: sign-ups with unique emails, Extended JSON loading, birthday cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions.documents import epoch_offset
from tidewire.operators.skew import salted_join

# --- users ------------------------------------------------------------------------


def register_users(requests: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Decides each sign-up request: the first per email (by ``registered_at``, then ``_id``) is accepted.

    Emails compare exactly.  An email already held by an ``existing`` user
    keeps that user: a request with the same ``_id`` is the same sign-up
    replayed (accepted again, nothing new), any other is a duplicate.
    Returns ``_id, email, accepted, kept_id``.  The winner per email is a
    ``min`` aggregate (combined map-side, so one very common email costs
    no more than others), then joined back by email with a salted join that
    splits such an email's requests over several tasks.
    """
    first = requests.groupBy("email").agg(F.min(F.struct("registered_at", "_id"))["_id"].alias("winner"))
    if existing is not None:
        held = existing.groupBy("email").agg(F.min(F.struct("registered_at", "_id"))["_id"].alias("holder"))
        first = first.join(held, "email", "left").select(
            "email", F.coalesce(F.col("holder"), F.col("winner")).alias("winner")
        )
    decided = salted_join(requests.select("_id", "email"), first, "email", "left")
    return decided.select(
        "_id",
        "email",
        (F.col("_id") == F.col("winner")).alias("accepted"),
        F.col("winner").alias("kept_id"),
    )


def accepted_users(requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """The full rows of the accepted requests."""
    return requests.join(decisions.where(F.col("accepted")).select("_id"), "_id", "left_semi")


def users_by_email(users: DataFrame, emails: DataFrame, column: str = "email") -> DataFrame:
    """Users whose email equals a requested one exactly; a repeated request adds no row."""
    wanted = emails.select(F.col(column).alias("email")).distinct()
    return users.join(wanted, "email", "left_semi").select(*users.columns)


# --- people (Extended JSON) ---------------------------------------------------------


def _kind(v: Column) -> Column:
    birthday = F.try_variant_get(v, "$.birthday", "variant")
    kind_name = F.schema_of_variant(birthday)
    date_text = F.try_variant_get(v, "$.birthday.$date", "string")
    date_long = F.try_variant_get(v, "$.birthday.$date.$numberLong", "string")
    is_date = kind_name.startswith("OBJECT") & (
        (F.schema_of_variant(F.try_variant_get(v, "$.birthday.$date", "variant")) == "STRING") | date_long.isNotNull()
    )
    return (
        F.when(birthday.isNull(), F.lit("missing"))
        .when(F.is_variant_null(birthday), F.lit("null"))
        .when(kind_name == "STRING", F.lit("string"))
        .when(is_date & (date_text.isNotNull() | date_long.isNotNull()), F.lit("date"))
        .otherwise(F.lit("other"))
    )


def _instant(v: Column) -> Column:
    """The birthday's instant in UTC as a zone-less timestamp, for ``$date`` values."""
    millis = F.try_variant_get(v, "$.birthday.$date.$numberLong", "string").try_cast("bigint")
    text = F.try_variant_get(v, "$.birthday.$date", "string")
    micros = F.unix_micros(F.try_to_timestamp(text))
    return F.coalesce(epoch_offset("MILLISECOND", millis), epoch_offset("MICROSECOND", micros))


def parse_people(lines: DataFrame, column: str = "line") -> DataFrame:
    """Parses Extended JSON people lines; adds ``accepted`` and the typed fields.

    A line is accepted when it is a JSON object with a text ``_id.$oid``.
    ``birthday_kind`` is ``date`` (``$date`` as ISO text or ``$numberLong``
    milliseconds), ``string``, ``null``, ``missing`` or ``other``.
    """
    v = F.try_parse_json(F.col(column))
    parsed = lines.select(F.col(column).alias("line"), v.alias("v"))
    oid = F.try_variant_get(F.col("v"), "$._id.$oid", "string")
    kind = _kind(F.col("v"))
    return parsed.select(
        "line",
        (F.col("v").isNotNull() & F.schema_of_variant("v").startswith("OBJECT") & oid.isNotNull()).alias("accepted"),
        oid.alias("_id"),
        F.try_variant_get(F.col("v"), "$.name", "string").alias("name"),
        F.try_variant_get(F.col("v"), "$.tags", "array<string>").alias("tags"),
        kind.alias("birthday_kind"),
        F.when(kind == "date", _instant(F.col("v"))).alias("birthday_date"),
        F.when(kind == "string", F.try_variant_get(F.col("v"), "$.birthday", "string")).alias("birthday_text"),
    )


def where_type(df: DataFrame, column: str, path: str, type_name: str) -> DataFrame:
    """Rows whose JSON text ``column`` holds a value of ``type_name`` (``STRING``, ``OBJECT``, ...) at ``path``."""
    value = F.try_variant_get(F.try_parse_json(F.col(column)), path, "variant")
    return df.where(F.coalesce(F.schema_of_variant(value).startswith(type_name), F.lit(False)))


PEOPLE_COLUMNS = ["_id", "name", "tags", "birthday_kind", "birthday_date", "birthday_text"]


def load_people(lines: DataFrame, column: str = "line") -> tuple[DataFrame, DataFrame]:
    """(people, rejected lines): one person per distinct ``_id``; identical repeated lines give one row.

    When different lines share an id, the smallest line wins.
    """
    parsed = parse_people(lines, column)
    good = parsed.where(F.col("accepted"))
    people = good.groupBy("_id").agg(F.min_by(F.struct(*PEOPLE_COLUMNS[1:]), F.col("line")).alias("p")).select(
        "_id", "p.*"
    )
    rejected = parsed.where(~F.col("accepted")).select("line")
    return people, rejected


# Birthday text formats tried in order: ISO date, "March 4, 1961", "4 Mar 1961", month-first "03/04/1961".
BIRTHDAY_FORMATS = ["yyyy-MM-dd", "MMMM d, yyyy", "d MMM yyyy", "MM/dd/yyyy"]


def parse_date_text(text: Column, formats: list[str]) -> Column:
    """The first format the whole text matches with a real date, as a date; null if none.

    Four-letter year patterns never accept a two-digit year.
    """
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])


def clean_birthdays(people: DataFrame, formats: list[str] | None = None) -> DataFrame:
    """Text birthdays parsed to dates, stored dates kept: ``_id, birthday, status, birthday_text``.

    ``status`` is ``date`` (already a date), ``parsed``, ``failed`` (text
    matching no format), ``null`` or ``missing``.
    """
    fmts = formats or BIRTHDAY_FORMATS
    parsed = parse_date_text(F.col("birthday_text"), fmts).cast("timestamp_ntz")
    kind = F.col("birthday_kind")
    status = (
        F.when(kind == "date", F.lit("date"))
        .when((kind == "string") & parsed.isNotNull(), F.lit("parsed"))
        .when(kind == "string", F.lit("failed"))
        .when(kind == "null", F.lit("null"))
        .when(kind == "missing", F.lit("missing"))
        .otherwise(F.lit("failed"))
    )
    birthday = F.when(kind == "date", F.col("birthday_date")).when(kind == "string", parsed)
    return people.select("_id", birthday.alias("birthday"), status.alias("status"), "birthday_text")
