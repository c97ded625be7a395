"""Column expressions for the per-value rules of the task app.

All are built-in Spark expressions, so they run inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tasksmith import schemas

# ISO date-time text with one or more digits per field, as the display rule accepts.
_LOOSE_ISO = r"^([0-9]+)-([0-9]+)-([0-9]+)T([0-9]+):([0-9]+):([0-9]+)\z"
_AUDIT_PREFIX = "System updated: Task status changed from "


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def password_digest(col: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text; null stays null.

    This is the unsalted digest the account store keeps, kept so existing rows
    still match; it is not a safe way to store passwords.
    """
    return F.sha2(_c(col), 256)


# English month abbreviations for display, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _two(col: Column) -> Column:
    return F.lpad(col.cast("string"), 2, "0")


def display_time(col: Column | str) -> Column:
    """Render a zone-less timestamp like ``Jan 01 at 12:05 AM``.

    Built from the stored fields, so no session time zone (and no daylight
    saving gap) can shift the wall-clock time shown.
    """
    c = _c(col)
    hour = F.hour(c)
    month = F.element_at(F.array(*[F.lit(m) for m in MONTHS]), F.month(c))
    hour12 = F.pmod(hour + 11, F.lit(12)) + 1
    return F.when(c.isNotNull(), F.concat(
        month, F.lit(" "), _two(F.dayofmonth(c)), F.lit(" at "), _two(hour12), F.lit(":"), _two(F.minute(c)),
        F.when(hour < 12, F.lit(" AM")).otherwise(F.lit(" PM"))))


def iso_text(col: Column | str) -> Column:
    """ISO text of a zone-less timestamp: seconds, then six fraction digits unless zero.

    Casting a ``timestamp_ntz`` to text is zone-free and drops trailing zero
    digits of the fraction, which are padded back to six.
    """
    text = _c(col).cast("string")
    base = F.regexp_replace(F.substring(text, 1, 19), " ", "T")
    fraction = F.when(text.contains("."), F.concat(F.lit("."), F.rpad(F.substring_index(text, ".", -1), 6, "0")))
    return F.concat(base, F.coalesce(fraction, F.lit("")))


def iso_date_text(col: Column | str) -> Column:
    """``yyyy-MM-dd`` text of a date, without going through any time zone."""
    return _c(col).cast("string")


def parse_loose_iso(col: Column | str) -> Column:
    """Zone-less timestamp read from ISO-like text, or null if it cannot be read.

    The text is cut at its first dot (dropping a fraction and anything after
    it), then must be year-month-dayThour:minute:second with one or more
    digits per field; an impossible date or time gives null.
    """
    head = F.substring_index(_c(col), ".", 1)
    fields = F.split(head, "[-T:]", 6)
    # try_cast: a digit run too long for an int is simply not a valid date.
    nums = [F.element_at(fields, i).try_cast("int") for i in range(1, 7)]
    return F.when(head.rlike(_LOOSE_ISO) & (nums[5] < 60),
                  F.try_make_timestamp_ntz(nums[0], nums[1], nums[2], nums[3], nums[4], nums[5]))


def display_timestamp_text(col: Column | str) -> Column:
    """Display form of ISO timestamp text, or the text unchanged if unreadable.

    For large inputs, add :func:`parse_loose_iso` as its own column first and
    render that with :func:`display_time`, so the parse runs once per row.
    """
    c = _c(col)
    return F.coalesce(display_time(parse_loose_iso(c)), c)


def status_label(col: Column | str) -> Column:
    """Underscores to spaces, then each word capitalised and the rest lower case."""
    return F.initcap(F.regexp_replace(_c(col), "_", " "))


def status_category(col: Column | str) -> Column:
    """The status itself when it is one of the four, else ``pending``."""
    c = _c(col)
    return F.when(c.isin(*schemas.STATUSES), c).otherwise(F.lit("pending"))


def message_kind(sender: Column | str, viewer: Column | str) -> Column:
    """``system`` for the System sender, ``sender`` for the viewer, else ``receiver``."""
    s, v = _c(sender), _c(viewer)
    return (F.when(s == schemas.SYSTEM_SENDER, F.lit("system"))
            .when(s == v, F.lit("sender"))
            .otherwise(F.lit("receiver")))


def status_change_text(old: Column | str, new: Column | str) -> Column:
    return F.concat(F.lit(_AUDIT_PREFIX), _c(old), F.lit(" to "), _c(new))


def self_assign_text(actor: Column | str) -> Column:
    return F.concat(F.lit("System updated: Task self-assigned by "), _c(actor))


def system_post_text(sender: Column | str, message: Column | str) -> Column:
    return F.concat(_c(sender), F.lit(" updated: "), _c(message))


def dedupe_keep_order(col: Column | str) -> Column:
    """Drop repeated list elements, keeping the first-seen order."""
    return F.array_distinct(_c(col))


def split_names(col: Column | str) -> Column:
    return F.array_distinct(F.split(_c(col), ","))


def join_names(col: Column | str) -> Column:
    return F.array_join(_c(col), ", ")


def user_initial(col: Column | str) -> Column:
    """First character of a name, upper-cased by full Unicode rules."""
    return F.upper(F.substring(_c(col), 1, 1))


def is_empty(col: Column | str) -> Column:
    """Null or zero-length text or list; a single space is not empty."""
    c = _c(col)
    return c.isNull() | (F.length(c) == 0)


def audit_transition(message: Column | str) -> tuple[Column, Column]:
    """(from_status, to_status) parsed from a status-change audit text, else nulls.

    The old status is the text between ``from `` and the first following
    `` to ``; the new status is the rest. Both must be non-empty.
    """
    m = _c(message)
    rest = F.substring(m, len(_AUDIT_PREFIX) + 1, 1 << 30)
    at = F.instr(rest, " to ")
    old = F.when(at > 0, rest.substr(F.lit(1), at - 1))
    new = F.when(at > 0, rest.substr(at + 4, F.lit(1 << 30)))
    ok = m.startswith(_AUDIT_PREFIX) & (at > 1) & (F.length(new) > 0)
    return F.when(ok, old), F.when(ok, new)
