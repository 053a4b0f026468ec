"""Parsing of text fields: e-mail domains, epoch-millisecond stage times,
user agents and marketing channels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Free e-mail providers: exact domains, plus any domain starting with "yahoo".
FREEMAIL_DOMAINS = ("gmail.com", "yahoo.com", "hotmail.com", "outlook.com", "yahoo.ca", "mail.ru", "163.com", "yahoo.fr")
FREEMAIL_PREFIX = "yahoo"

# User-agent markers of bots and uptime monitors: the first is matched with its
# exact letter case, the second in any case.
BOT_AGENT_EXACT = "PingdomPageSpeed"
BOT_AGENT_ANY_CASE = "bot"

# Marketing channels from the lower-cased referrer medium (m) and source (s);
# the first rule that holds wins.
PAID_SEARCH_MEDIUMS = ("cpc", "ppc", "paidsearch", "paid search")
DISPLAY_MEDIUMS = ("display", "+cta+start+free+today", "sponcon", "social-paid", "fbdvby")
EMAIL_MEDIUMS = ("email", "nurture")
EMAIL_SOURCE = "email"
REFERRAL_MEDIUM = "referral"
SOCIAL_MEDIUMS = ("social", "rss")
ORGANIC_MEDIUMS = ("organic", "search")
ORGANIC_UNKNOWN_MEDIUM = "unknown"
ORGANIC_UNKNOWN_SOURCES = ("google", "yahoo!")
DIRECT_MEDIUMS = ("direct", "", "invite")
OTHER_CHANNEL = "(Other)"

# Whole numbers as text: an optional sign and at most 18 digits (fits a bigint). Instants
# are kept in microseconds, so milliseconds have a smaller range.
_INTEGER_TEXT = r"^[+-]?[0-9]{1,18}\z"
_MOST_MILLIS = (2**63 - 1) // 1000


def email_domain(email: Column) -> Column:
    """Text after the first '@'; the whole address when it has none; NULL for NULL."""
    pos = F.instr(email, "@")
    return F.when(pos > 0, F.substring(email, pos + 1, 1 << 30)).otherwise(email)


def is_freemail(domain: Column, domains: Sequence[str] = FREEMAIL_DOMAINS, prefix: str = FREEMAIL_PREFIX) -> Column:
    """Case-sensitive freemail test; a NULL domain is not freemail."""
    return F.coalesce(domain.isin(*domains) | domain.startswith(prefix), F.lit(False))


def epoch_millis_text_to_timestamp(text: Column) -> Column:
    """The UTC instant of an epoch-millisecond string; '', NULL, non-integers and
    numbers beyond the range of instants give NULL."""
    whole = F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))
    return F.timestamp_millis(F.when(F.abs(whole) <= _MOST_MILLIS, whole))


def is_bot_agent(agent: Column) -> Column:
    """True when a user agent marks a bot or an uptime monitor; NULL agents give NULL (no match)."""
    return agent.contains(BOT_AGENT_EXACT) | F.lower(agent).contains(BOT_AGENT_ANY_CASE)


def channel_grouping(medium: Column, source: Column) -> Column:
    """One of eight marketing channels; values are lower-cased but not trimmed."""
    m = F.lower(medium)
    s = F.lower(source)
    return (
        F.when(m.isin(*PAID_SEARCH_MEDIUMS), "Paid Search")
        .when(m.isin(*DISPLAY_MEDIUMS), "Display")
        .when(m.isin(*EMAIL_MEDIUMS) | (s == EMAIL_SOURCE), "Email")
        .when(m == REFERRAL_MEDIUM, "Referral")
        .when(m.isin(*SOCIAL_MEDIUMS), "Social")
        .when(m.isin(*ORGANIC_MEDIUMS) | ((m == ORGANIC_UNKNOWN_MEDIUM) & s.isin(*ORGANIC_UNKNOWN_SOURCES)), "Organic Search")
        .when(m.isin(*DIRECT_MEDIUMS) | m.isNull(), "Direct")
        .otherwise(OTHER_CHANNEL)
    )


def url_host_part(url: Column) -> Column:
    """The text between '://' and the next '/', port included; NULL without '://'."""
    after = F.try_element_at(F.split(url, "://"), F.lit(2))
    return F.substring_index(after, "/", 1)
