"""Rules that detect candidate PII spans, and the labeling functions that vote on them.

Patterns use possessive quantifiers and lookbehinds so that they match in linear time and constant stack space on
texts of any length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import let

LABELERS = ("format", "validity", "boundary", "gazetteer", "context")

# Gazetteers: common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = """
    Alice Ana Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily Emma
    Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus
    Laura Linda Louis Lucía Lukas Manuel Maria Marie Mary María Michael Michel Monika Nathalie Nicolas Olivia Patricia
    Paul Peter Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()
SURNAMES = """
    Anderson Becker Bernard Brown Davis Dubois Durand Fernández Fischer García González Hoffmann Johnson Jones Laurent
    Leroy López Martin Martínez Meyer Miller Moore Moreau Müller Petit Pérez Rodríguez Schmidt Schneider Smith Sánchez
    Taylor Wagner Weber Williams Wilson
""".split()
# Common top-level domains, English street suffixes, and countries that issue IBANs.
TOP_DOMAINS = "at au be br ca ch cn co com de edu es eu fr gov in info io it jp mx net nl org ru uk us".split()
STREETS = "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way".split()
IBAN_COUNTRIES = (
    "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE".split()
)
# Context keywords indicating that the following number or name is not PII.
IMPERSONAL_CUES = "build checksum commit doi hash invoice isbn md5 order release section serial sha sha1 sha256 version"

_NAME_PATTERN = r"\p{Lu}\p{Ll}++"
_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"


def _regex_alternation(words: list[str]) -> str:
    return "(?:" + "|".join(words) + ")"


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]+", "")


def _is_ip_address(span: Column) -> Column:
    return F.forall(
        F.split(span, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(span: Column) -> Column:
    """Check that the span has 16 to 19 digits and a valid Luhn checksum."""

    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, pos_from_right: Column) -> Column:
            value = F.substring(digits, -pos_from_right, F.lit(1)).cast("int") * (
                2 - pos_from_right % 2
            )
            return acc + value - F.when(value > 9, 9).otherwise(0)

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit
        )
        return F.when(F.length(digits).between(16, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(span), passes_luhn)


def _is_phone_number(span: Column) -> Column:
    return F.length(_extract_digits(span)).between(8, 15)


def _is_iban(span: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end, map A-Z to 10-35, and expect 1 mod 97."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_extract_all(
        F.regexp_replace(span, "^(....)(.*)$", "$2$1"), F.lit("[^ ]"), 0
    )
    return F.aggregate(rotated, F.lit(0), update_remainder) == 1


def _is_social_security_number(span: Column) -> Column:
    return ~span.rlike("^(?:000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class SpanRule:
    """A rule that treats the leftmost, non-overlapping matches of ``pattern`` as candidate spans of type ``kind``.

    ``needs`` is a cheap prefilter regex that any matching text must satisfy. ``usual`` matches the standard format,
    ``known`` matches gazetteer entries, and ``cues`` lists context keywords that precede a span. If ``certain`` is
    set, a valid match is accepted regardless of the votes.
    """

    kind: str
    pattern: str
    needs: str = "[0-9]"
    certain: bool = False
    is_valid: Callable[[Column], Column] | None = None
    usual: str | None = None
    known: str | None = None
    cues: str = ""

    def votes(
        self, span: Column, left_context: Column, right_context: Column
    ) -> list[Column]:
        """Return the vote of each of ``LABELERS`` on a span and its context: 1, -1, or 0 to abstain."""

        def to_vote(condition: Column | None) -> Column:
            return F.lit(0) if condition is None else F.when(condition, 1).otherwise(-1)

        def is_preceded_by(cues: str) -> Column:
            return left_context.rlike(
                rf"(?iu)(?<!\p{{L}}){_regex_alternation(cues.split())}\W++(?:\p{{L}}++\W++){{0,2}}$"
            )

        has_adjacent_alnum = left_context.rlike(
            r"[\p{L}\p{N}]\z"
        ) | right_context.rlike(r"^[\p{L}\p{N}]")
        return [
            to_vote(span.rlike(f"^(?:{self.usual})$") if self.usual else None),
            to_vote(self.is_valid(span) if self.is_valid else None),
            F.when(has_adjacent_alnum, -1).otherwise(0),
            to_vote(span.rlike(self.known) if self.known else None),
            F.when(is_preceded_by(self.cues), 1)
            .when(is_preceded_by(IMPERSONAL_CUES), -1)
            .otherwise(0),
        ]


RULES = (
    SpanRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        certain=True,
        usual=r"[A-Za-z0-9].*\.[A-Za-z]{2,}",
        known=rf"(?i)\.{_regex_alternation(TOP_DOMAINS)}$",
        cues="contact correo courriel email from mail write",
    ),
    SpanRule(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        certain=True,
        is_valid=_is_ip_address,
        usual=r"(?:(?:0|[12]?[1-9]?[0-9]|[12]0[0-9])(?:\.|$)){4}",
        cues="address client host ip server",
    ),
    SpanRule(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        certain=True,
        is_valid=_is_card_number,
        usual=r"[0-9]{4}(?:(?:[ -]?[0-9]{4}){3}|[ -]?[0-9]{6}[ -]?[0-9]{5})",
        known=r"^(?=.{15,23}$)(?:3[47]|4|5[1-5]|6011|65)",
        cues="amex card carte karte kreditkarte mastercard tarjeta visa",
    ),
    SpanRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        certain=True,
        is_valid=_is_phone_number,
        usual=r"\+[1-9][0-9]{0,2}(?:[ .-]?\(?[0-9]\)?){6,14}",
        cues=_PHONE_CUES,
    ),
    SpanRule(
        "email",
        r"(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot )[\w-]++)++",
        needs=r"dot[\]) ]",
        usual=r".*[\[(]at[\])].*|.* dot [a-z]{2,3}",
        known=rf"(?i)\W{_regex_alternation(TOP_DOMAINS)}$",
        cues="contact correo courriel email mail write",
    ),
    SpanRule(
        "phone",
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
        usual=r"\([2-9][0-9]{2}\) ?[0-9]{3}-[0-9]{4}|[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}",
        cues=_PHONE_CUES,
    ),
    SpanRule(
        "national_id",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        is_valid=_is_social_security_number,
        cues="security ssn taxpayer",
    ),
    SpanRule(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        is_valid=_is_iban,
        known=rf"^{_regex_alternation(IBAN_COUNTRIES)}.{{13}}",
        cues="account compte cuenta iban konto",
    ),
    SpanRule(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        usual=r"(?i:[0-9a-f]{32,64})|[A-Z0-9]{20}|(?=.*[A-Z])(?=.*[a-z]).{32,128}",
        known=r"^(?:AKIA|AIza|gh[opsu]_|sk[-_]|xox[bp]-)",
        cues="apikey bearer key password secret token",
    ),
    SpanRule(
        "address",
        rf"(?<![0-9])[0-9]{{1,5}}(?: {_NAME_PATTERN}){{1,3}} {_regex_alternation(STREETS)}\b",
        known=rf" {_regex_alternation([street for street in STREETS if street not in ('Court', 'Place', 'Way')])}$",
        cues="address live lives resides",
    ),
    SpanRule(
        "name",
        rf"(?=\p{{Lu}})(?:{_regex_alternation(GIVEN_NAMES)}|(?<=Mr\. |Ms\. |Mrs\. |Dr\. |name is ){_NAME_PATTERN}) {_NAME_PATTERN}",
        needs=" ",
        usual=r"(\p{L}{2,}) (?!\1$)\p{L}{3,}",
        known=rf" {_regex_alternation(SURNAMES)}$",
        cues="dear dr frau herr madame monsieur mr mrs ms name señor señora signed",
    ),
)
