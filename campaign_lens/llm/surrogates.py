"""Personal data replaced by invented values of the same kind and form.

Everything runs as DataFrame expressions.  A value's replacement follows from a secret key
and the value alone, so one person, address or number keeps one replacement in the whole
corpus; a check over all found values makes sure that two values never share one and that no
replacement is itself a value found in the corpus.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaign_lens.llm.common import staged
from campaign_lens.llm.given_names import GIVEN_NAMES

TITLES = "Mr|Mrs|Ms|Miss|Herr|Frau|Monsieur|Madame|Señor|Señora|господин|госпожа"
SYLLABLES = {
    "latin": "ba be bo da del do fa fer ga gor ha hol ka kel la lin ma mer na nor pa per ra ros sa sel ta tor va vel wa wil",
    "cyrillic": "ба бе бо да де до за зо ка ко ла ле ло ма ме мо на не но па пе по ра ро са се со та те то ва во",
}


def _any_of(words: Iterable[str]) -> str:
    """A pattern for any of ``words`` that tries a beginning they share only once."""
    tree: dict = {}
    for word in words:
        node = tree
        for letter in word:
            node = node.setdefault(letter, {})
        node[""] = {}

    def pattern(node: dict) -> str:
        ways = [re.escape(letter) + pattern(rest) for letter, rest in sorted(node.items()) if letter]
        return f"(?:{'|'.join(ways)}){'?' if '' in node else ''}" if ways else ""

    return pattern(tree)


_GIVEN = _any_of(n for line in GIVEN_NAMES for n in line.split())
#: Words that begin with a capital in headings and are no surnames.
_NO_SURNAME = (
    "The|And|Or|Of|In|On|At|By|To|For|From|With|But|As|Is|Was|Has|Had|He|She|It|They|We|You|This|That|Who|Der|Die|Das|Und|"
    "Ist|Hat|Mit|Von|Für|Le|La|Les|Et|Est|Des|Du|El|Los|Las|Es|Que|И|В|На|Не|Он|Она|Это|"
    "Academy|Airport|Avenue|Award|Cathedral|City|College|Council|County|Foundation|Hospital|Institute|Library|Museum|Period|"
    "Prize|School|Society|Station|Street|University"
)
#: Given names that are words of their own; behind an article they name no person, as in "the Christian Church".
_WORDS_TOO = "April|Art|Christian|Dean|Faith|Frank|Grace|Grant|Hope|Joy|June|Mark|May|Rose|Summer|Victoria|Will"
_AN_ARTICLE = r"(?<=(?<![\p{L}\p{N}])(?:[Tt]he|[Aa]|[Aa]n) )"
#: Endings of surnames by gender, a man's and a woman's: the two forms of a family's name count as one.
ENDINGS = (("([оеё]в|[иы]н)", "", "а"), ("([сц]к)", "ий", "ая"), ("([oe]v)", "", "a"), ("([sc]k)", "i", "a"))
_SURNAME = rf"(?!(?:{_NO_SURNAME})(?!\p{{L}}))(?:\p{{Lu}}['’])?\p{{Lu}}\p{{L}}+(?:-\p{{Lu}}\p{{L}}+)*"
#: What may stand between a given name and its surname: initials and a particle.
_BETWEEN = r"(?: \p{Lu}\.){0,2}(?: (?:van der|van den|van|von|de la|de|del|da|di))? "
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_ALONE, _END = r"(?<![\p{L}\p{N}_.+-])", r"(?![\p{L}\p{N}_]|[.-]\d)"
#: What stands before a credential: its keyword, perhaps quoted, and a sign of assignment.
_KEYWORD = r"(?i:token|password|passwd|pwd|secret|(?:api|access|secret|private)[_-]?key)\\?[\"']?"
_SECRET = r"[^\s\"'<>]{6,}+"
#: Behind a colon a plain word is prose, as in "the secret: patience"; a credential mixes cases, digits or signs.
_PROSE = r"(?:\p{Lu}?\p{Ll}++|\p{Lu}++)(?:[-'’]\p{L}++)*+(?![^\s.,;:!?)\]])"
_ASSIGNED = r"(?<=[=:][\s\\\"']{0,5})"
_MAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
#: What counts as personal data: credentials, mail addresses, international and North American phone numbers,
#: network addresses, payment cards, social security and bank account numbers, and access keys.
PATTERNS = (
    rf"{_ASSIGNED}(?<=[\"'])(?:(?<={_KEYWORD}\s{{0,3}}[=:]\s{{0,3}}\\?\")[^\"\n]{{6,}}+(?=\")|(?<={_KEYWORD}\s{{0,3}}[=:]\s{{0,3}}')[^'\n]{{6,}}+(?='))",
    rf"{_ASSIGNED}(?:(?<={_KEYWORD}\s{{0,3}}=\s{{0,3}}[\"']?){_SECRET}|(?<={_KEYWORD}\s{{0,3}}:\s{{0,3}})(?!{_PROSE}|https?://){_SECRET})",
    _MAIL,
    rf"(?<![\p{{L}}\p{{N}}+])(?:\+\d{{1,3}}[ .-]?)?\(\d{{2,4}}\)[ .-]?\d{{3,4}}[ .-]?\d{{4}}{_END}",
    rf"(?<![\p{{L}}\p{{N}}+])\+\d{{1,3}}(?:[ .-]?\d{{2,4}}){{2,4}}{_END}",
    rf"{_ALONE}\d{{3}}[.-]\d{{3}}[.-]\d{{4}}{_END}",
    rf"{_ALONE}(?<!\d )[2-9]\d\d [2-9]\d\d \d{{4}}{_END}(?! \d)",
    rf"{_ALONE}(?:{_OCTET}\.){{3}}{_OCTET}{_END}",
    rf"{_ALONE}\d(?:[ -]?\d){{12,18}}{_END}",
    rf"{_ALONE}\d{{3}}-\d{{2}}-\d{{4}}{_END}",
    rf"{_ALONE}[A-Z]{{2}}\d{{2}}(?: ?[A-Z0-9]{{4}}){{3,7}}(?: ?[A-Z0-9]{{1,3}})?{_END}",
    rf"{_ALONE}AKIA[0-9A-Z]{{16}}{_END}",
)
#: None begins within a word, and one look for that spares all others.
_STARTS = r"(?<![\p{L}\p{N}])"
_FORMS = "|".join(f"(?:{p})" for p in PATTERNS[3:])
ANY = rf"{_STARTS}(?:{'|'.join(f'(?:{p})' for p in PATTERNS[:3])}|(?=[+(0-9A-Z])(?:{_FORMS}))"
#: A title or given names, and the surname behind them.
PERSON = rf"(?=[\p{{Lu}}г]){_STARTS}(?!{_AN_ARTICLE}(?:{_WORDS_TOO})(?!\p{{L}}))(?:{_GIVEN}|(?:{TITLES})\.?)(?:{_BETWEEN}{_GIVEN})*{_BETWEEN}{_SURNAME}"
#: Cheap signs that a text may hold personal data other than names.
SIGNS = rf"[0-9@]|AKIA|{_KEYWORD}\s{{0,3}}[=:]"
MOST_ATTEMPTS = 60


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _luhn_rest(digits: Column) -> Column:
    """Sum of a card number's digits by the Luhn rule, modulo 10; 0 for a valid number."""
    def add(total, place):
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10


def kind_of(value: Column) -> Column:
    """The kind of a found value; null for a number that only looks like a card, and for masked credentials like ``******``."""
    digits = _digits(value)
    return (
        F.when(value.rlike(rf"^{_MAIL}$"), "mail")
        .when(value.rlike(rf"^(?:{_OCTET}\.){{3}}{_OCTET}$"), "address")
        .when(value.rlike(r"^\d{3}-\d{2}-\d{4}$"), "number")
        .when(value.rlike(r"^[+(]|^\d{3}[ .-]\d{3}[ .-]\d{4}$") & value.rlike(r"^[\d+() .-]+$"), "phone")
        .when(value.rlike(r"^[\d -]+$") & F.length(digits).between(13, 19), F.when(_luhn_rest(digits) == 0, "card"))
        .when(value.isin([n for line in GIVEN_NAMES for n in line.split()]), "given")
        .when(value.rlike(rf"^{_SURNAME}$") & ~value.rlike(r"^\p{Lu}{12,}$"), "surname")
        .when(F.length(F.regexp_replace(value, r"[^\p{L}\p{N}]", "")) >= 6, "code")
    )


def _family_name(value: Column) -> Column:
    """A surname as a man bears it."""
    for stem, his, hers in ENDINGS:
        value = F.regexp_replace(value, rf"(?<=\p{{L}}{{2}}){stem}{hers}$", f"$1{his}")
    return value


def _as_hers(value: Column) -> Column:
    for stem, his, hers in ENDINGS:
        value = F.regexp_replace(value, rf"{stem}{his}$", f"$1{hers}")
    return value


def _core(kind: Column, value: Column) -> Column:
    """What two spellings of one value have in common."""
    return (
        F.when(kind == "mail", F.lower(value))
        .when(kind == "phone", F.right(_digits(value), F.lit(10)))
        .when(kind == "card", _digits(value))
        .when(kind == "surname", _family_name(F.initcap(value)))
        .otherwise(value)
    )


def _stream(key: str) -> Column:
    """384 hexadecimal digits that follow from the key, the value and the attempt."""
    secret = F.concat_ws("|", F.lit(key), "kind", "core", "attempt")
    return F.concat(*[F.sha2(F.concat(secret, F.lit(f"|{n}")), 512) for n in range(3)])


def _invented(key: str, kind: Column, core: Column, attempt: Column, stream: Column) -> Column:
    """The replacement of a core value at one attempt."""

    def number(place: Column) -> Column:
        return F.conv(F.substring(stream, place * 2 % 380 + 1, F.lit(2)), 16, 10).cast("int")

    def like(text: Column) -> Column:
        """``text`` with every digit and letter replaced by another of its class; hexadecimal stays hexadecimal."""
        letters = F.when(text.rlike("^[0-9a-fA-F]+$"), 6).otherwise(26)

        def at(place):
            c = F.substring(text, place, F.lit(1))
            return (
                F.when(c.rlike(r"\d"), (number(place) % 10).cast("string"))
                .when(c.rlike("[a-z]"), F.char(F.lit(97) + number(place) % letters))
                .when(c.rlike("[A-Z]"), F.char(F.lit(65) + number(place) % letters))
                .when(c.rlike(r"\p{L}"), F.char(F.lit(97) + number(place) % 26))
                .otherwise(c)
            )

        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), at), "")

    def octet(n: int) -> Column:
        return (number(F.lit(n)) % 254 + 1).cast("string")

    domain = F.substring_index(core, "@", -1)
    again = F.when(attempt > 0, F.concat(F.lit("."), F.substring(stream, 370, 4))).otherwise("")
    mail = F.concat(
        like(F.substring_index(core, "@", 1)), again, F.lit("@"),
        F.substring(F.sha2(F.concat_ws("|", F.lit(key), domain), 256), 1, 8), F.lit(".example."),
        F.when(domain.rlike(r"\.(com|net|org)$"), F.substring_index(domain, ".", -1)).otherwise("com"),
    )
    open_card = F.concat(F.left(core, F.lit(1)), F.substring(like(core), F.lit(2), F.length(core) - 2), F.lit("0"))
    card = F.concat(F.left(open_card, F.length(core) - 1), ((10 - _luhn_rest(open_card)) % 10).cast("string"))

    def name(script: str) -> Column:
        """Four syllables, one more for every second attempt, and the ending of the name it stands for."""
        parts = F.array(*[F.lit(s) for s in SYLLABLES[script].split()])
        syllables = F.transform(F.sequence(F.lit(0), 3 + F.floor(attempt / 2).cast("int")), lambda n: F.element_at(parts, number(n) % 32 + 1))
        ending = F.regexp_extract(core, "(?:" + "|".join(stem + his for stem, his, _ in ENDINGS) + ")$", 0)
        return F.concat(F.initcap(F.array_join(syllables, "")), ending)

    code = F.when(core.startswith("AKIA"), F.concat(F.lit("AKIA"), like(F.substring(core, F.lit(5), F.length(core))))).when(
        core.rlike(r"^[A-Z]{2}\d{2}"), F.concat(F.left(core, F.lit(2)), like(F.substring(core, F.lit(3), F.length(core))))
    )
    return (
        F.when(kind == "mail", mail)
        .when(kind == "address", F.concat_ws(".", *[octet(n) for n in range(4)]))
        .when(kind == "card", card)
        .when(kind == "surname", F.when(core.rlike(r"\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin")))
        .when(kind == "code", F.coalesce(code, like(core)))
        .otherwise(like(core))
    )


def _given_names(key: str) -> dict[str, str]:
    """Each given name's replacement: the next in a keyed order of its line; a name of several lines counts in the first."""
    out: dict[str, str] = {}
    for line in GIVEN_NAMES:
        own = {n for n in line.split() if n not in out}
        order = sorted(own, key=lambda n: hmac.new(key.encode(), n.encode(), hashlib.sha256).digest())
        out |= dict(zip(order, order[1:] + order[:1]))
    return out


def distinct_replacements(values: DataFrame, key: str) -> DataFrame:
    """(kind, core, replacement) for the distinct ``values`` (kind, core).

    Values whose replacement is taken, or is itself a value of the corpus, try again until all
    differ.  Given names come from fixed lists that map one to one.
    """
    pairs = F.explode(F.split(F.lit(" ".join(f"{old}/{new}" for old, new in _given_names(key).items())), " "))
    names = values.sparkSession.range(1).select(pairs.alias("pair")).select(
        F.substring_index("pair", "/", 1).alias("core"), F.substring_index("pair", "/", -1).alias("replacement")
    )
    waiting = values.where("kind <> 'given'").withColumn("attempt", F.lit(0))
    settled = values.where("kind = 'given'").join(F.broadcast(names), "core").select("kind", "core", "replacement")
    used = values.select("kind", F.col("core").alias("replacement"))
    for _ in range(MOST_ATTEMPTS):
        tried = waiting.withColumn("stream", _stream(key)).withColumn(
            "replacement", _invented(key, *[F.col(c) for c in ("kind", "core", "attempt", "stream")])
        )
        free = tried.join(used, ["kind", "replacement"], "left_anti")
        first = free.groupBy("kind", "replacement").agg(F.min("core").alias("core"))
        fresh = staged(first.select("kind", "core", "replacement"), "surrogates")
        settled = settled.unionByName(fresh)
        waiting = staged(waiting.join(fresh, ["kind", "core"], "left_anti").withColumn("attempt", F.col("attempt") + 1), "surrogates-open")
        if waiting.isEmpty():
            return settled
        used = used.unionByName(fresh.select("kind", "replacement"))
    raise ValueError(f"some values found no free replacement in {MOST_ATTEMPTS} attempts")


def _in_form_of(kind: Column, value: Column, replacement: Column) -> Column:
    """The replacement with the layout and case of the value it stands for."""
    def at(place):
        c = F.substring(value, place, F.lit(1))
        behind = F.length(_digits(F.substring(value, place, F.length(value))))
        taken = F.substring(replacement, F.length(replacement) - behind + 1, F.lit(1))
        return F.when(c.rlike(r"\d") & (behind <= F.length(replacement)), taken).otherwise(c)

    laid_out = F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), at), "")
    spelled = F.initcap(value)
    replacement = F.when((kind == "surname") & (spelled != _family_name(spelled)), _as_hers(replacement)).otherwise(replacement)
    shouted = kind.isin("mail", "surname") & (value == F.upper(value))
    return F.when(kind.isin("phone", "card"), laid_out).when(shouted, F.upper(replacement)).otherwise(replacement)


def _names(text: str) -> Column:
    """The distinct given names and surnames of the persons in a text."""
    words = F.split(F.array_join(F.regexp_extract_all(text, F.lit(PERSON), F.lit(0)), " "), " ")
    return F.array_distinct(F.filter(words, lambda w: w.rlike(rf"^{_SURNAME}$") & ~w.isin(TITLES.split("|"))))


def _by_names(apply: Callable[[Column], Column]) -> Column:
    """``apply`` to the pattern of a text's personal data: ``ANY``, and the ``names`` that the text holds."""
    own = F.concat(F.lit(rf"{ANY}|{_STARTS}(?:"), F.array_join("names", "|"), F.lit(r")(?![\p{L}\p{N}_])"))
    return F.when(F.size("names") == 0, apply(F.lit(ANY))).otherwise(apply(own))


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all columns and rows stay.

    Texts without personal data, null and empty texts pass unchanged.  Only texts that hold
    some are split and put together again, so a value at any place in a text of any length is
    replaced once.  Repeated rows stay repeated and read alike.  A name found once in a text is
    replaced wherever it stands in that text, also alone.
    """
    has = F.coalesce(F.col("text").rlike(SIGNS) & F.col("text").rlike(ANY) | F.col("text").rlike(PERSON), F.lit(False))
    columns = docs.columns
    found = staged(
        docs.where(has).select(
            F.struct(*columns).alias("doc"),
            F.monotonically_increasing_id().alias("row"),
            _names("text").alias("names"),
        ),
        "surrogate-texts",
    )
    values = found.select("row", F.posexplode(_by_names(lambda p: F.regexp_extract_all("doc.text", p, F.lit(0)))).alias("place", "value"))
    values = values.withColumn("kind", kind_of(F.col("value"))).withColumn("core", _core(F.col("kind"), F.col("value")))
    values = staged(values, "surrogate-values")
    known = distinct_replacements(staged(values.where("kind is not null").select("kind", "core").distinct(), "surrogate-distinct"), key)
    new = F.coalesce(_in_form_of(F.col("kind"), F.col("value"), F.col("replacement")), F.col("value"))
    changed = (
        values.join(known, ["kind", "core"], "left")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("place", new.alias("new")))).alias("new"))
    )
    between = _by_names(lambda p: F.split("doc.text", p, -1))
    text = F.array_join(F.zip_with(between, F.col("new.new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    rebuilt = found.join(changed, "row").select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in columns])
    return docs.where(~has).unionByName(rebuilt)
