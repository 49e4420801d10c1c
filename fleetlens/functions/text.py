"""Text matching on messages, hostnames and addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def search_regex(c: Column | str, pattern: str) -> Column:
    """Unanchored regular-expression search ignoring letter case.

    ``(?iU)`` makes the match case-insensitive with Unicode case rules and
    Unicode character classes, so 'lỗi' finds 'LỖI'. Null text never matches.
    """
    return F.coalesce(_col(c).rlike("(?iU)" + pattern), F.lit(False))


def _quoted(text: str) -> str:
    """A regular expression matching ``text`` literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def contains_ci(c: Column | str, text: str) -> Column:
    """Whether the text occurs anywhere, in any letter case; null never matches.

    The literal is quoted, so regex metacharacters in it match themselves.
    """
    return search_regex(c, _quoted(text))


# What marks a failed and an accepted SSH login in a message.
FAILED_PASSWORD = "failed password"
ACCEPTED_LOGINS = ("accepted password", "accepted publickey")


def failed_password(message: Column | str = "message") -> Column:
    """A failed SSH password attempt: 'failed password' anywhere, any case."""
    return contains_ci(message, FAILED_PASSWORD)


def accepted_login(message: Column | str = "message") -> Column:
    """An accepted SSH login by password or public key, any case."""
    return search_regex(message, "|".join(_quoted(text) for text in ACCEPTED_LOGINS))


def login_part(message: Column | str, words: str) -> tuple[Column, Column]:
    """The user and the source address of a login message, both null unless it names a source.

    ``words`` are what comes before the user, such as 'failed password for '. The
    user goes on to the last ' from ', so a user name may hold ' from ' itself;
    it may be empty too. The source ends at white space. Letter case of the
    fixed words does not matter.
    """
    # The user never starts with 'invalid user ' itself, so that part is not given back.
    shape = f"(?isU){_quoted(words)}(?:invalid user )?+(.*) from ([^ \\t\\r\\n]*)"
    source = F.nullif(F.regexp_extract(_col(message), shape, 2), F.lit(""))
    return F.when(source.isNotNull(), F.regexp_extract(_col(message), shape, 1)), source


def named_field(message: Column | str, name: str) -> Column:
    """The value of the first ``NAME=value`` among the words of a message; null when absent or empty."""
    value = F.regexp_extract(_col(message), f"(?<![^ \\t\\r\\n]){name}=([^ \\t\\r\\n]*)", 1)
    return F.nullif(value, F.lit(""))


def wording(message: Column | str) -> Column:
    """A message with every word that holds a digit masked as '#', and single blanks between words."""
    # A match can only start at a word's start, so long words without digits are read once.
    masked = F.regexp_replace(_col(message), "(?<![^ \\t\\r\\n])[^ \\t\\r\\n0-9]*+[0-9][^ \\t\\r\\n]*+", "#")
    return F.trim(F.regexp_replace(masked, "[ \\t\\r\\n]+", " "))


def normalize_ip(ip: Column | str) -> Column:
    """A host address as one string.

    An address arrives as one string or as the JSON text of a list; a list
    becomes its elements joined by a comma, in list order, without blanks.
    Text that looks like a list but does not parse is kept as sent.
    """
    c = _col(ip)
    as_list = F.from_json(c, "array<string>")
    return F.when(
        F.ltrim(c).startswith("["), F.coalesce(F.array_join(as_list, ","), c)
    ).otherwise(c)
