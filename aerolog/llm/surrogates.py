"""Replacing personal data by keyed surrogates of the same type and form.

Every distinct entity of the corpus draws a surrogate from a keyed hash. Draws
are checked against each other and against the entities themselves, across the
whole corpus, and drawn again where they collide: different entities stay
different, and every mention of one entity gets the same replacement, written
the way that mention was.

A form of address shows which words are a name; from there on they are found
everywhere in that text. Each word of a name has its own surrogate, so full and
short forms agree whatever the title.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
import secrets
import unicodedata
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from aerolog.llm.sieve import mark_possible
from aerolog.session import checkpoint_root

# Forms of address that introduce a name, by the gender they state.
TITLES = {
    "f": "Mrs Ms Miss Madam Frau Madame Mme Mademoiselle Señora Sra Señorita Signora госпожа",
    "m": "Mr Mister Sir Herr Monsieur Señor Signor господин",
    "n": "Dr Prof Professor Mx",
}
# Given names to draw from, by script and gender.
GIVEN = {
    ("latin", "f"): "Anna Clara Elena Emma Ines Julia Laura Lena Maria Nina Nora Olivia Rosa Sara Sofia Vera",
    ("latin", "m"): "Adam Bruno David Felix Hugo Ivan Jonas Leon Lucas Martin Max Noah Oscar Paul Samuel Victor",
    ("latin", "n"): "Alex Andrea Charlie Dominique Jamie Jules Kim Luca Morgan Noel Robin Sascha",
    ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга София Юлия",
    ("cyrillic", "m"): "Антон Борис Виктор Денис Иван Максим Олег Павел Роман Юрий",
    ("cyrillic", "n"): "Саша Женя Валя Слава",
}
SYLLABLES = {"latin": "ba del fen gor hal kin lor mar nev pol ras sim tor vel win zan",
             "cyrillic": "ба вел гор дан зим кор лев мир нов пол рас сол тар фед хар ян"}
# Capitalised words that may follow a form of address but are no names.
NO_NAMES = ("Suite Apt Unit Floor Room "  # in addresses, after Dr for Drive
            "I The This That These Those We You He She It They If And But Or In On At For To Please Thank Thanks Your My Our "
            "Der Die Das Wir Sie Ich Er Es Und Aber Bitte Je Nous Vous Il Elle Et Mais El Los Las Yo Usted Pero Por Я Мы Вы Он Она И Но")
# Scripts that write words without spaces, or join endings to names.
UNSPACED = {"cjk", "hiragana", "katakana", "hangul", "thai", "lao", "khmer", "myanmar"}
_TITLE = "|".join(sorted((w for words in TITLES.values() for w in words.split()), key=len, reverse=True))
_GENDER = {w.lower(): g for g, words in TITLES.items() for w in words.split()}

_BASIC = [chr(c) for c in range(0x10000)]
_UPPER = "".join(c for c in _BASIC if c.isupper() or c.istitle())
_LOWER = "".join(c for c in _BASIC if c.islower())
_MARKS = "".join(c for c in _BASIC if unicodedata.category(c) in ("Mn", "Mc"))  # vowel signs and accents of their own
_REST = rf"(?:[^\W\d_]|[{_MARKS}]|['’](?=[{_UPPER}]))"
_WORD = (rf"(?!(?:{_TITLE}|{'|'.join(NO_NAMES.split())})(?!\w))"
         rf"(?:[{_UPPER}]{_REST}+|[^\W\d_{_UPPER}{_LOWER}]{_REST}*)")
# Between a title and its name; a line may end there. All repeats are bounded, so that time grows with the text alone.
_GAP = "(?:[ \u00a0\u202f]{1,3}\n?|\n) {0,3}"
_PARTICLE = r"(?:(?:von|van|vom|zu|zur|der|den|de|del|della|di|da|dos|du|la|le|ten|ter|bin|ibn|al|el) +)"

# How keys of widespread services begin.
KEY_PREFIX = (r"(?:sk|pk|rk)_(?:live|test)_|sk-(?:proj-|ant-)?|gh[opsur]_|github_pat_|glpat-|xox[abeoprs]-|AKIA|ASIA|AIza"
              r"|npm_|pypi-|hf_|SG\.")
SECRET_NAME = r"(?:(?<![A-Za-z])(?:[kK]ey|KEY|[tT]oken|TOKEN|[sS]ecret|SECRET)|(?<=[a-z])(?:Key|Token|Secret)|apikey|APIKEY)"
PASSWORD_NAME = "(?:[pP]ass(?:[wW]ord|wd|phrase)|PASS(?:WORD|WD|PHRASE)|[pP]wd|PWD)"

# Where two patterns match at one place the earlier one counts.
PATTERNS = {
    "email": r"(?<![\w.+%-])[\w.+%-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": (r"(?<=[\"'=:\s])[0-9A-Fa-f]{32,}(?![0-9A-Za-z])"
               r"|(?<![\w-])(?:eyJ[\w-]{5,}\.eyJ[\w-]{5,}\.[\w-]{10,}"  # a web token: two JSON objects and a signature
               rf"|(?:{KEY_PREFIX})(?=[A-Za-z_-]{{0,40}}\d)[\w-]{{16,}}(?:\.[\w-]{{16,}})?)"
               # The value given to a name like api_key: with a digit in it, or for passwords anything in quotes.
               rf"|(?:{SECRET_NAME}|{PASSWORD_NAME})[\"']?\s{{0,3}}[:=]{{1,2}}\s{{0,3}}"
               r"(?:\"(?=[^\"\s]{0,200}\d)(?P<double>[^\"\s]{6,})\"|'(?=[^'\s]{0,200}\d)(?P<single>[^'\s]{6,})'"
               r"|(?!https?:)(?=[^\s\"',;()<>\[\]{}]{0,200}\d)(?P<plain>[^\s\"',;()<>\[\]{}]{6,})(?<![.:!?])(?![(\[\w]))"
               rf"|{PASSWORD_NAME}[\"']?\s{{0,3}}[:=]{{1,2}}\s{{0,3}}(?:\"(?P<word>[^\"\s]{{6,}})\"|'(?P<term>[^'\s]{{6,}})')"),
    # Written out, or shortened after a first group as addresses in use have it.
    "ipv6": (r"(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?=[A-Fa-f]{0,3}\d)[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{1,4}){0,5}::"
             r"(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![\w:])"),
    "iban": r"(?<![\w-])[A-Z]{2}\d\d(?=(?: ?[A-Z]{0,4}\d){8})(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?!\w)",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    # Country code 1 has ten more digits; elsewhere groups vary. Another number may follow at once.
    "phone": (r"(?<![\w+])\+(?:1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
              r"|[2-9]\d{0,2}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){2,4})(?!\d|\.\d)"
              # 00 in place of the plus
              r"|(?<![\w+.,/-])(?:00[1-9]\d{0,2}[ .-](?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){2,4}"
              # North American numbers without the country
              r"|(?:1[ .-])?(?:\([2-9]\d\d\) ?[2-9]\d\d[ .-]|[2-9]\d\d(?P<by>[.-])[2-9]\d\d(?P=by))\d{4}"
              # An area code with its 0 and 9 to 12 digits in all, but no date and no end of a grouped number
              r"|(?=\(?0[1-9])(?!\d\d(?P<sep>[./-])\d\d(?P=sep)(?:19|20)\d\d(?!\d))(?!(?<=\d )0\d\d(?: \d{3})+(?!\d))"
              r"(?=(?:[ ()/.-]{0,3}\d){9,12}(?!\d))(?:\(0\d{1,4}\) ?|0\d{1,4}(?: ?[/-] ?|[ .]))\d{2,8}(?:[ .-]\d{2,8}){0,4})"
              r"(?!\d|[.,-]\d)"),
    "card": (r"(?<![\d.,-])(?:\d{13,19}|(?:\d{4} ){3}\d{4}(?: \d{3})?|(?:\d{4}-){3}\d{4}(?:-\d{3})?"
             r"|\d{4}[ -]\d{6}[ -]\d{5})(?!\d|[.,-]\d)"),
    "name": (rf"(?<!\w)(?:(?:{_TITLE})\.?{_GAP}){{1,5}}(?:[{_UPPER}]\. ?)*{_PARTICLE}*{_WORD}(?:-{_WORD})*"
             rf"(?: (?:[{_UPPER}]\. ?)*{_PARTICLE}*{_WORD}(?:-{_WORD})*)*"),
}
_ANY = re.compile("|".join(f"(?P<{k}>{p})" for k, p in PATTERNS.items()))
_VALUES = ("double", "single", "plain", "word", "term")
# Without one of these a text can hold none of the patterns.
_HINT = re.compile(rf"@|\d|(?:{_TITLE})\b|{PASSWORD_NAME}")
_HEX = re.compile("[0-9A-Fa-f]{32,}")
_PREFIX = re.compile(rf"(?:{KEY_PREFIX}|eyJ)?")
_TITLES = re.compile(rf"(?:(?:{_TITLE})\.?{_GAP})*")
_WORDS = re.compile(_WORD)
MENTION = "kind string, entity string, start int, end int, mention string, gender string"


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def _address(text: str) -> str:
    """An IPv6 address in its short form; text that only looks like one stays."""
    try:
        return ipaddress.IPv6Address(text).compressed
    except ValueError:
        return text.lower()


def canonical(kind: str, mention: str) -> str:
    """What all mentions of one entity share, whatever their spacing or case."""
    if kind == "phone" and "+" not in mention:  # as with the country, where the form tells it
        digits = _digits(mention)
        return digits[2:] if digits[:2] == "00" else digits if digits[0] in "01" else "1" + digits
    if kind in ("phone", "card"):
        return _digits(mention)
    if kind == "secret" and not _HEX.fullmatch(mention):
        return mention
    if kind == "iban":
        return mention.replace(" ", "")
    if kind == "ipv6":
        return _address(mention)
    if kind == "name":
        return " ".join(_WORDS.findall(mention[_TITLES.match(mention).end():])).lower()
    return mention.lower()


def _form(word: str) -> str:
    """A pattern for a name's word wherever a text has it, a genitive s aside."""
    forms = "|".join(re.escape(f) for f in sorted({word, word.upper(), word.capitalize()}))
    return f"(?:{forms})" if _script(word) in UNSPACED else rf"(?<!\w)(?:{forms})(?=s?(?!\w))"


def _untitled(text: str, found: list[dict]) -> list[dict]:
    """The other mentions of the names that ``found`` has, outside of what it covers."""
    words = {w for f in found if f["kind"] == "name" for w in _WORDS.findall(f["mention"])}
    if not words:
        return []
    one = "(?:" + "|".join(_form(w) for w in sorted(words, key=lambda w: (-len(w), w))) + ")"
    more, at = [], 0
    pattern = re.compile(f"{one}(?:[ -]{one})*")
    for f in [*found, {"start": len(text), "end": len(text)}]:
        while (m := pattern.search(text, at)) and m.start() < f["start"]:
            if m.end() <= f["start"]:
                more.append({"kind": "name", "entity": canonical("name", m[0]), "start": m.start(), "end": m.end(),
                             "mention": m[0]})
            at = m.end()
        at = f["end"]
    return more


def name_words(found: dict) -> list[dict]:
    """A mention of a name word by word; words before the last are given names of the gender its title states."""
    titles = _TITLES.match(found["mention"])
    genders = [_GENDER[t.rstrip(".").lower()] for t in titles[0].split()]
    gender = next((g for g in genders if g != "n"), "n")
    words = list(_WORDS.finditer(found["mention"], titles.end()))
    # Of a name with a hyphen at its end, as of a single word, all is the family's.
    family = found["mention"].rfind(" ") + 1
    return [{"kind": "name", "entity": w[0].lower(), "start": found["start"] + w.start(), "end": found["start"] + w.end(),
             "mention": w[0], "gender": gender if titles[0] and w.start() < family else None} for w in words]


def find_entities(text: str | None) -> list[dict]:
    """Personal data and secrets in a text, in order, without overlaps."""
    if not text or not _HINT.search(text):
        return []
    found = []
    for m in _ANY.finditer(text):
        part = next((g for g in _VALUES if m[g]), 0) if m.lastgroup == "secret" else 0
        found.append({"kind": m.lastgroup, "entity": canonical(m.lastgroup, m[part]), "start": m.start(part),
                      "end": m.end(part), "mention": m[part]})
    return sorted(found + _untitled(text, found), key=lambda f: f["start"])


class _Draw:
    """A stream of keyed random choices for one entity and attempt."""

    def __init__(self, key: bytes, *what: str):
        self.key, self.what, self.count, self.pool = key, "\0".join(what).encode(), 0, 0
        self.left = 1

    def below(self, n: int) -> int:
        if self.left < n << 32:
            digest = hmac.new(self.key, self.what + self.count.to_bytes(4, "big"), hashlib.sha256).digest()
            self.pool, self.left, self.count = int.from_bytes(digest, "big"), 1 << 256, self.count + 1
        self.pool, out = divmod(self.pool, n)
        self.left //= n
        return out


def _script(text: str) -> str:
    """The first script other than Latin that a text has letters of, or Latin."""
    scripts = (unicodedata.name(c, "LATIN").split()[0].lower() for c in text if c.isalpha())
    return next((s for s in scripts if s != "latin"), "latin")


@cache
def _alphabet(script: str, block: int) -> str:
    """Small or caseless letters of a script, from the 128 characters of a block."""
    if script == "cyrillic":
        return "абвгдежзиклмнопрстуфхцчшэюя"
    near = [chr(c) for c in range(block * 128, block * 128 + 128)] if script != "latin" else []
    return "".join(c for c in near if unicodedata.name(c, "").lower().startswith(script)
                   and unicodedata.category(c) in ("Ll", "Lo")) or "abcdefghijklmnopqrstuvwxyz"


def _letters(text: str) -> str:
    script = _script(text)
    return _alphabet(script, next((ord(c) // 128 for c in text if c.isalpha() and _script(c) == script), 0))


def _like(text: str, draw: _Draw) -> str:
    """Other letters and digits in the same places; the letters are of the text's script."""
    letters = _letters(text)
    return "".join(str(draw.below(10)) if c.isdigit() else letters[draw.below(len(letters))] if c.isalpha() else c
                   for c in text)


def _luhn(number: str) -> int:
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(number))) % 10


def surrogate(key: bytes, kind: str, entity: str, attempt: int) -> str:
    """The canonical form of an entity's replacement; each attempt draws another."""
    draw = _Draw(key, kind, entity, str(attempt))
    if kind == "email":  # in a domain reserved for examples, so it never reaches anyone
        local, _, domain = entity.partition("@")
        more = "".join(str(draw.below(10)) for _ in range(attempt // 4))  # short addresses run out
        return (f"{_like(local, draw)}{more}@{_like(domain.split('.')[0], draw)}"
                f".example.{('com', 'net', 'org')[draw.below(3)]}")
    if kind == "secret":
        if _HEX.fullmatch(entity):
            return "".join("0123456789abcdef"[draw.below(16)] for _ in entity)
        start = _PREFIX.match(entity).end()
        drawn = "".join(str(draw.below(10)) if c.isdigit() else chr(ord("A" if c.isupper() else "a") + draw.below(26))
                        if c.isalpha() else c for c in entity[start:])
        return entity[:start] + drawn + "".join(str(draw.below(10)) for _ in range(attempt // 4))
    if kind == "ipv6":  # from the block reserved for documentation
        return "2001:db8:" + ":".join(f"{1 + draw.below(0xffff):x}" for _ in range(6))
    if kind == "iban":  # country and form stay, and the check digits are right
        body = "".join(str(draw.below(10)) if c.isdigit() else chr(ord("A") + draw.below(26)) for c in entity[4:])
        return f"{entity[:2]}{98 - int(''.join(str(int(c, 36)) for c in body + entity[:2] + '00')) % 97:02}{body}"
    if kind == "ip":  # from the block reserved for future use, until that is crowded
        return ".".join(str(n) for n in (240 + draw.below(15) if attempt < 16 else 1 + draw.below(254),
                                         draw.below(256), draw.below(256), 1 + draw.below(254)))
    if kind == "phone":  # the country stays: one digit from 1 and 7 on, two at least elsewhere
        country = 1 if entity[0] in "017" else 2
        if entity[0] == "1" and len(entity) == 11:  # area and exchange start from 2
            digits = [str(2 + draw.below(8) if i in (0, 3) else draw.below(10)) for i in range(10 + attempt // 16)]
            return "1" + "".join(digits)
        if entity[0] == "0":
            return f"0{1 + draw.below(9)}" + "".join(str(draw.below(10)) for _ in range(len(entity) - 2 + attempt // 16))
        # Where a country's numbers of one length are used up, longer ones follow.
        return entity[:country] + "".join(str(draw.below(10)) for _ in range(len(entity) - country + attempt // 16))
    if kind == "card":  # valid numbers stay valid
        body = "".join(str(draw.below(10)) for _ in entity[:-1])
        valid = str(-_luhn(body + "0") % 10)
        return body + (valid if _luhn(entity) == 0 else str((int(valid) + 1 + draw.below(9)) % 10))
    gender, _, name = entity.partition(":")
    script = _script(name)
    if script not in SYLLABLES:
        letters = _letters(name)
        return "".join(letters[draw.below(len(letters))] for _ in range(len(name) + attempt))
    syllables = SYLLABLES[script].split()
    given = GIVEN[script, gender].lower().split() if gender else [""]
    # Where names run out, longer ones follow.
    return given[draw.below(len(given))] + "".join(
        syllables[draw.below(len(syllables))] for _ in range(attempt + (0 if gender else 2)))


def written_like(kind: str, mention: str, replacement: str) -> str:
    """A surrogate in the form of one mention: its separators, title and case."""
    if kind in ("phone", "card"):
        if kind == "phone" and "+" not in mention:
            own = _digits(mention)
            replacement = "00" + replacement if own[:2] == "00" else replacement if own[0] in "01" else replacement[1:]
        digits = iter(replacement)
        return "".join(next(digits) if c.isdigit() else c for c in mention) + "".join(digits)
    if kind == "iban":
        places = iter(replacement)
        return "".join(c if c == " " else next(places) for c in mention)
    if kind == "name":
        return replacement.upper() if mention.isupper() and len(mention) > 1 else replacement.capitalize()
    return replacement.upper() if mention.isupper() and (kind != "secret" or _HEX.fullmatch(mention)) else replacement


def _arrow(function, columns: str):
    """A task body that maps the values of each row to one string."""
    def run(batches):
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([function(*r) for r in rows], pa.string())],
                                             names=[*batch.schema.names, columns])
    return run


def _bare(entity: str) -> Column:
    """An entity without the gender that stands before a given name."""
    return F.when(F.col("kind") == "name", F.substring_index(entity, ":", -1)).otherwise(F.col(entity))


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """A surrogate for each distinct (kind, entity), unlike any other surrogate or entity.

    Works on the table of entities as a whole: each round keeps the draws that
    collide with nothing and draws again for the rest.
    """
    settled, pending, attempt = None, entities.select("kind", "entity").distinct().checkpoint(), 0
    known = pending
    while True:
        def draw(kind, entity, attempt=attempt):
            return surrogate(key, kind, entity, attempt)

        drawn = pending.mapInArrow(_arrow(draw, "surrogate"), "kind string, entity string, surrogate string")
        taken = known.select("kind", _bare("entity").alias("surrogate"))
        if settled is not None:
            taken = taken.union(settled.select("kind", "surrogate"))
        first = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("entity")) == 1
        drawn = (drawn.withColumn("first", first)
                 .join(taken.distinct().withColumn("taken", F.lit(True)), ["kind", "surrogate"], "left")
                 .select("kind", "entity", "surrogate", (F.col("first") & F.col("taken").isNull()).alias("good"))
                 .checkpoint())
        good = drawn.where("good").drop("good")
        settled = good if settled is None else settled.union(good)
        pending, attempt = drawn.where("not good").select("kind", "entity"), attempt + 1
        if pending.isEmpty():
            return settled


def replace_personal_data(documents: DataFrame, *, key: bytes | None = None, text: str = "text") -> DataFrame:
    """The documents with personal data in ``text`` replaced by surrogates; other columns stay as they are.

    Covers e-mail addresses, phone numbers (international, North American, or
    with an area code that starts with 0), card numbers, bank
    account numbers (IBAN), IP addresses, access tokens, values assigned to
    names like key or password, and names: a name, of any number of words, must
    follow a form of address once in a text, then all its mentions there are
    replaced. Initials and particles stay. With the
    same ``key`` an entity gets the same first draw in every run (a given name
    where titles state the same gender for it); without one a random key is made
    and the replacements can't be linked to another run's. Texts that are
    null, empty or free of such data are returned unchanged, repeated rows are
    all kept.
    """
    checkpoint_root(documents.sparkSession)
    key = key or secrets.token_bytes(32)

    def find(batches):
        for batch in batches:
            for size, content, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if found := find_entities(value):
                    parts = [p for f in found for p in (name_words(f) if f["kind"] == "name" else [f])]
                    yield pa.RecordBatch.from_pylist([{"size": size, "content": content, **p} for p in parts],
                                                     schema=found_schema)

    found_schema = pa.schema([("size", pa.int32()), ("content", pa.int64()), ("kind", pa.string()),
                              ("entity", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                              ("mention", pa.string()), ("gender", pa.string())])
    # Equal texts hold equal entities, so their content names them: ids may repeat or be missing.
    content = [F.length(text).alias("size"), F.xxhash64(text).alias("content")]
    mentions = (documents.select(*content, F.col(text).alias("text")).where("text is not null")
                .mapInArrow(find, f"size int, content bigint, {MENTION}").distinct().checkpoint())
    # A given name has one gender in the corpus: the one that titles state for it, if they agree.
    stated = [F.max(F.col("gender") == g) for g in "fm"]
    gender = F.when(F.max("gender").isNull(), "").when(stated[0] == stated[1], "n").when(stated[0], "f").otherwise("m")
    entities = (mentions.groupBy("kind", "entity").agg(gender.alias("gender"))
                .withColumn("entity", F.when(F.col("kind") == "name", F.concat("gender", F.lit(":"), "entity"))
                            .otherwise(F.col("entity"))))
    assigned = assign_surrogates(entities, key).withColumn("entity", _bare("entity"))
    replaced = (mentions.join(assigned, ["kind", "entity"])
                .select("size", "content", "start", "end", "kind", "mention", "surrogate")
                .mapInArrow(_arrow(lambda s, c, a, e, kind, mention, new: written_like(kind, mention, new), "new"),
                            "size int, content bigint, start int, end int, kind string, mention string, "
                            "surrogate string, new string")
                .groupBy("size", "content").agg(F.array_sort(F.collect_list(F.struct("start", "end", "new"))).alias("edits")))
    names = documents.columns
    own = documents.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), *content)
    # Texts without personal data, most of them, aren't shuffled.
    marked = mark_possible(own, mentions, "content", "possible")
    joined = (marked.where("possible").join(replaced, ["size", "content"], "left")
              .select("row", F.col(f"row.`{text}`").alias("text"), "edits"))

    def edit(batches):
        for batch in batches:
            texts = []
            for value, edits in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if edits:
                    ends = [0, *(e["end"] for e in edits)]
                    kept = [value[a: e["start"]] + e["new"] for a, e in zip(ends, edits, strict=False)]
                    value = "".join(kept) + value[ends[-1]:]
                texts.append(value)
            rows = batch.column(0)
            columns = [pa.array(texts, pa.string()) if c == text else rows.field(i) for i, c in enumerate(names)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return joined.mapInArrow(edit, documents.schema).union(marked.where("not possible").select("row.*"))
