"""Kinds of personal data (PII), with their detection patterns and positive and negative signals.

Patterns use possessive quantifiers and start only where a match can begin, so they run in linear
time without growing the stack, even on very long runs of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SpanKind:
    """Detection rules for one kind of span. All string fields except ``name`` are regular expressions.

    ``pattern`` extracts candidates from texts that pass the cheap ``hint`` prefilter, and ``check``
    validates their format. The ``known`` and ``public`` gazetteers match within a span; ``cues`` and
    ``counter_cues`` match the words just before it. For a ``base`` kind, ``check`` alone decides.
    """

    name: str
    pattern: str
    hint: str | None = "[0-9]"
    check: Callable[[Column], Column] | None = None
    known: str | None = None
    public: str | None = None
    cues: str | None = None
    counter_cues: str | None = None
    base: bool = False


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _is_ip(span: Column) -> Column:
    return F.forall(
        F.split(span, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(span: Column) -> Column:
    def to_luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    reversed_digits = F.regexp_extract_all(F.reverse(span), F.lit("[0-9]"), 0)
    luhn_sum = F.aggregate(
        F.transform(reversed_digits, to_luhn_term), F.lit(0), lambda acc, x: acc + x
    )
    return F.length(_extract_digits(span)).between(16, 19) & (luhn_sum % 10 == 0)


def _is_iban(span: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substring(span, 5, 64), F.substring(span, 1, 4))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0), F.lit(0), update_mod97
        )
        == 1
    )


# Context words that indicate a phone number, and those that indicate a non-personal ID such as an order number.
_PHONE_CUES = "tel|telephone|phone|call|mobile|cell|fax|telefon|téléphone|teléfono"
_CATALOGUE_CUES = "order|invoice|isbn|sku|serial|part|model|tracking|version|build"
# Titles, salutations and common given names in English, German, French and Spanish.
_TITLES = "Mr|Mrs|Ms|Dr|Prof|Dear|Contact|Herr|Frau|Monsieur|Madame|Señor|Señora"
_GIVEN_NAMES = (
    "Alice|Ana|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|Elizabeth|Emma|Hans|James|Jane|Jean"
    "|Jennifer|John|José|Joseph|Juan|Julia|Karl|Klaus|Laura|Linda|Lucas|Luis|Maria|María|Marie|Mark|Mary|Michael"
    "|Olivia|Patricia|Paul|Peter|Pierre|Richard|Robert|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|William"
)

KINDS = (
    SpanKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        check=lambda span: F.lit(True),
        known=r"(?i)\.(?:com|org|net|edu|gov|de|fr|es|uk)$",
        public="(?i)^(?:no-?reply|info|support|admin|sales)@",
        cues="mail|email|contact|write|from|to",
        base=True,
    ),
    SpanKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        check=_is_ip,
        public=r"^(?:0|127|255)\.",
        cues="ip|address|host|client|login",
        counter_cues="version|release|section|build",
        base=True,
    ),
    SpanKind(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        check=_is_card,
        known="^(?=.{16})(?:4|5[1-5]|2[2-7]|35|6011|62|65)",
        cues="card|visa|mastercard|karte|carte|tarjeta",
        counter_cues=_CATALOGUE_CUES,
        base=True,
    ),
    SpanKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check=lambda span: F.length(_extract_digits(span)).between(8, 15),
        known=r"^\+(?:1|7|33|34|39|44|49|52|55|81|86|91)[ (.-]",
        cues=_PHONE_CUES,
        counter_cues=_CATALOGUE_CUES,
        base=True,
    ),
    SpanKind(
        "spelled_email",
        r"(?i)(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
        hint=r"[\[(](?:at|AT|dot|DOT)[\])]| (?:dot|DOT) ",
        check=lambda span: F.when(span.rlike(r"[\[(]"), True),
        known=r"(?i)\b(?:com|org|net|edu|gov|de|fr|es|uk)$",
        cues="mail|email|contact|write",
    ),
    SpanKind(
        "local_phone",
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
        check=lambda span: F.when(span.rlike(r"^\(|^[0-9]{3}-[0-9]{3}-"), True),
        public=r"^\(?8(?:00|33|44|55|66|77|88)",
        cues=_PHONE_CUES,
        counter_cues=_CATALOGUE_CUES,
    ),
    SpanKind(
        "national_id",
        "[0-9]{3}-[0-9]{2}-[0-9]{4}",
        check=lambda span: ~span.rlike("^(?:000|666|9)|-00-|-0000$"),
        cues="ssn|social security|tax id",
        counter_cues=_CATALOGUE_CUES,
    ),
    SpanKind(
        "iban",
        "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3})?+",
        check=_is_iban,
        known="^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT|SE)",
        cues="iban|account|konto|compte|cuenta",
        counter_cues=_CATALOGUE_CUES,
    ),
    SpanKind(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
        known="^(?:AKIA|ghp_|sk-|sk_live_|xox[bp]-|AIza)",
        cues="token|key|secret|password|passwd|bearer|credential",
        counter_cues="commit|checksum|hash|digest|sha1|sha256|md5|uuid",
    ),
    SpanKind(
        "person",
        rf"(?=\p{{Lu}})(?!(?:{_TITLES})\b)\p{{Lu}}\p{{Ll}}++(?: \p{{Lu}}\p{{Ll}}++){{1,2}}+",
        hint=None,
        known=f"(?:^| )(?:{_GIVEN_NAMES}) ",
        public=r"\b(?:License|Public|Inc|Ltd|Company|University|Foundation|Street|Avenue|Road|City)\b",
        cues=f"{_TITLES}|name|signed|patient",
    ),
    SpanKind(
        "address",
        r"(?<![0-9])[0-9]{1,5}+(?: \p{Lu}\p{Ll}++){2,4}+",
        known=r" (?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Way|Rue|Calle)\b",
        cues="address|lives|living|resides|ship to|deliver to",
    ),
    SpanKind(
        "birth_date",
        "[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}",
        cues="born|birth|birthday|dob|geboren|né|née|nacido|nacida",
        counter_cues="published|updated|released|copyright|posted",
    ),
)
