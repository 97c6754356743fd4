"""Format-preserving pseudonyms for personal data in texts.

Validated numbers and dates, e-mail names and credentials are replaced by
values of the same format. Each value goes through a keyed Feistel permutation
of its format's own values, so equal values stay equal in all documents,
different ones stay different, and whoever holds the key can undo it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
# The value after a password, token or key assignment, and cloud access keys.
CREDENTIAL = r"(?<=(?i:password|passwd|secret|token|api_key|apikey)[ ]{0,2}[=:][ ]{0,2}[\"']?)(?![\"' ])[A-Za-z0-9/+_-]{8,}+"
ACCESS_KEY = r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])"
PHONE = r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]\d{3}[ .-]\d{4}(?![\w-])"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)"
DATE = r"(?<![\w/-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4})(?![\w/-])"
# Neighbouring groups of digits, up to the next value of another kind. Cards are looked for among them.
NUMBERS = (
    r"(?<![\w-])(?=\d(?:[ -]?\d){12})\d++(?!\w|-(?!\d))"
    rf"(?:[ -](?!{PHONE}|{ADDRESS}|{DATE})\d++(?!\w|-(?!\d)))*+"
)
FOUND = "|".join((EMAIL, CREDENTIAL, ACCESS_KEY, PHONE, ADDRESS, DATE, NUMBERS))
# How cards are written: unbroken, or in the groups printed on them with one repeated separator.
CARD = (
    r"^(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,4}|\d{4}([ -])\d{4}\2\d{4}\2\d{4}\2\d{1,3}"
    r"|\d{4}([ -])(?:\d{6}\3\d{4,5}|\d{5}\3\d{6}|\d{4}\3\d{5}|\d{3}\3\d{3}\3\d{3})|\d{6}[ -]\d{13})$"
)
MOST_GROUPS = 5

# Dates are permuted within one 400-year cycle of the calendar: 146,097 days,
# which are 233 * 627.
CYCLE_START, CYCLE = "1700-01-01", (233, 627)


def keyed(key: str, *parts: Column) -> Column:
    """A 48-bit number drawn from the key and the parts."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")


def permute_characters(text: Column, key: str) -> Column:
    """A permutation of the texts with the same classes of characters in the same places.

    Digits stay digits and letters stay letters of the same case; all else
    stays. The halves of the Feistel network are the even and the odd places.
    """

    def one_round(chars: Column, r: Column) -> Column:
        turn = F.pmod(r, F.lit(2))
        other = F.array_join(F.filter(chars, lambda _, i: F.pmod(i, F.lit(2)) != turn), "")

        def move(c: Column, i: Column) -> Column:
            code, step = F.ascii(c), keyed(key, r, i, other)

            def within(first: int, size: int) -> Column:
                return F.char(F.lit(first) + F.pmod(code - first + step, F.lit(size)))

            return (
                F.when(F.pmod(i, F.lit(2)) != turn, c)
                .when(c.between("0", "9"), within(48, 10))
                .when(c.between("a", "z"), within(97, 26))
                .when(c.between("A", "Z"), within(65, 26))
                .otherwise(c)
            )

        return F.transform(chars, move)

    rounds = F.array(*[F.lit(r) for r in range(ROUNDS)])
    return F.array_join(F.aggregate(rounds, F.split(text, ""), one_round), "")


def permute_number(value: Column, sizes: tuple[int, int], key: str) -> Column:
    """A permutation of 0 to sizes[0] * sizes[1] - 1, whose halves are quotient and remainder."""
    high, low = sizes

    def one_round(s: Column, r: Column) -> Column:
        a = F.pmod(s["a"] + keyed(key, r, s["b"]), F.lit(high))
        return F.struct(a.alias("a"), F.pmod(s["b"] + keyed(key, r, F.lit("low"), a), F.lit(low)).alias("b"))

    value = value.cast("long")
    start = F.struct(F.floor(value / low).alias("a"), F.pmod(value, F.lit(low)).alias("b"))
    rounds = F.array(*[F.lit(r) for r in range(ROUNDS // 2)])
    return F.aggregate(rounds, start, one_round, lambda s: s["a"] * low + s["b"])


def luhn_sum(digits: Column, first_doubled: int) -> Column:
    """Luhn sum of a text of digits, read from the right; ``first_doubled`` is 0 or 1."""
    values = F.transform(
        F.reverse(F.split(digits, "")),
        lambda d, i: F.when(F.pmod(i, F.lit(2)) != first_doubled, d.cast("int")).otherwise(
            F.floor(d.cast("int") * 2 / 10) + F.pmod(d.cast("int") * 2, F.lit(10))
        ),
    )
    return F.aggregate(values, F.lit(0).cast("long"), lambda s, v: s + v)


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def is_card(text: Column) -> Column:
    """Whether 13 to 19 digits, however grouped, have a right check digit."""
    digits = digits_of(text)
    return F.length(digits).between(13, 19) & (F.pmod(luhn_sum(digits, 1), F.lit(10)) == 0)


def part(text: Column, personal: bool) -> Column:
    return F.struct(text.alias("text"), F.lit(personal).alias("personal"))


def split_cards(numbers: Column) -> Column:
    """Cut neighbouring groups of digits into cards, which are ``personal``, and what lies between them.

    A number before or after a card is not part of it. Groups that hold no card
    as cards are written are one card if their digits are valid together.
    """
    groups = F.regexp_extract_all(numbers, F.lit(r"\d+[ -]?"), F.lit(0))

    def joined(i: Column, n: Column) -> Column:
        return F.array_join(F.slice(groups, i + 1, n), "")

    def groups_of_card(_: Column, i: Column) -> Column:
        """How many groups the longest card from group ``i`` on has; 0 without one."""
        sizes = F.sequence(F.least(F.lit(MOST_GROUPS), F.size(groups) - i), F.lit(1), F.lit(-1))
        texts = F.transform(sizes, lambda n: F.struct(n.alias("n"), F.regexp_replace(joined(i, n), "[ -]$", "").alias("text")))
        fits = F.filter(texts, lambda t: F.when(t["text"].rlike(CARD), is_card(t["text"])).otherwise(False))
        return F.struct(i.alias("i"), F.coalesce(F.get(fits, F.lit(0))["n"], F.lit(0)).alias("n"))

    def add(done: Column, at: Column) -> Column:
        text = joined(at["i"], F.greatest(at["n"], F.lit(1)))
        card = F.array(part(F.regexp_extract(text, r"^(.*\d)", 1), True), part(F.regexp_extract(text, "[ -]?$", 0), False))
        parts = F.concat(done["parts"], F.when(at["n"] > 0, card).otherwise(F.array(part(text, False))))
        return F.when(at["i"] < done["next"], done).otherwise(
            F.struct(parts.alias("parts"), (at["i"] + F.greatest(at["n"], F.lit(1))).alias("next"))
        )

    none = F.struct(F.filter(F.array(part(F.lit(""), False)), lambda p: F.lit(False)).alias("parts"), F.lit(0).alias("next"))
    parts = F.aggregate(F.transform(groups, groups_of_card), none, add, lambda s: s["parts"])
    whole = ~F.exists(parts, lambda p: p["personal"]) & is_card(numbers)
    return F.when(whole, F.array(part(numbers, True))).otherwise(parts)


def move_card(card: Column, key: str) -> Column:
    """Permute all digits but the first, and set the last one so that the number stays valid."""
    head, body = F.substring(card, 1, 1), card.substr(F.lit(2), F.length(card) - 2)
    moved = F.concat(head, permute_characters(body, key))
    check = F.pmod(-luhn_sum(digits_of(moved), 0), F.lit(10))
    return F.concat(moved, check.cast("string"))


def move_address(address: Column, key: str) -> Column:
    """Permute an IPv4 address among all addresses."""
    octets = F.transform(F.split(address, r"\."), lambda x: x.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda s, x: s * 256 + x)
    moved = permute_number(number, (1 << 16, 1 << 16), key)
    return F.concat_ws(".", *[F.pmod(F.shiftright(moved, s), F.lit(256)).cast("string") for s in (24, 16, 8, 0)])


def move_date(date: Column, form: str, key: str) -> Column:
    """Permute a date within its 400-year cycle of the calendar."""
    start = F.to_date(F.lit(CYCLE_START))
    day = F.datediff(F.try_to_date(date, form), start)
    days = CYCLE[0] * CYCLE[1]
    moved = permute_number(F.pmod(day, F.lit(days)), CYCLE, key) + F.floor(day / days) * days
    return F.date_format(F.date_add(start, moved.cast("int")), form)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; a number or date that fails its validation stays as it is."""
    at = F.instr(value, "@")
    octets = F.split(value, r"\.")
    rules: list[tuple[Column, Callable[[], Column]]] = [
        (at > 0, lambda: F.concat(permute_characters(value.substr(F.lit(1), at - 1), key), value.substr(at, F.length(value)))),
        (value.rlike(f"^{ACCESS_KEY}$"), lambda: F.concat(F.lit("AKIA"), permute_characters(value.substr(F.lit(5), F.lit(16)), key))),
        (
            value.rlike(f"^{ADDRESS}$"),
            lambda: F.when(F.forall(octets, lambda x: x.cast("int") <= 255), move_address(value, key)).otherwise(value),
        ),
        (value.rlike(r"^\d{4}-\d\d-\d\d$"), lambda: F.coalesce(move_date(value, "yyyy-MM-dd", key), value)),
        (value.rlike(r"^\d\d/\d\d/\d{4}$"), lambda: F.coalesce(move_date(value, "dd/MM/yyyy", key), value)),
        # The country code, the area code and the first digit after it stay.
        (
            value.rlike(f"^{PHONE}$"),
            lambda: F.concat(
                value.substr(F.lit(1), F.length(value) - 7), permute_characters(value.substr(F.length(value) - 6, F.lit(7)), key)
            ),
        ),
        (value.rlike(f"^{NUMBERS}$"), lambda: move_card(value, key)),
    ]
    out = F.when(rules[0][0], rules[0][1]())
    for test, move in rules[1:]:
        out = out.when(test, move())
    return out.otherwise(permute_characters(value, key))


def pseudonymise(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace personal data in every whole text.

    Covers e-mail names, phone numbers, payment cards with a right check digit,
    IPv4 addresses, calendar dates, and the values of password, token and key
    assignments. Returns the id column, ``text`` and ``n_replaced``, one row per
    input row. Null texts stay null, texts without such data stay as they are,
    and so do numbers and dates that are not valid. Other columns are not read.
    """
    text = F.col(text_col)
    # Split and matches alternate, so zipping them rebuilds the text.
    found = F.when(text.rlike("[0-9@=:]"), F.regexp_extract_all(text, F.lit(FOUND), F.lit(0)))
    found = F.transform(found, lambda v: F.when(v.rlike(f"^{NUMBERS}$"), split_cards(v)).otherwise(F.array(part(v, True))))
    marked = docs.select(F.col(id_col), text.alias("text"), found.alias("found"))
    new = F.transform(
        "found", lambda v: F.transform(v, lambda p: F.when(p["personal"], pseudonym(p["text"], key)).otherwise(p["text"]))
    )
    changed = F.size(F.filter(F.zip_with(F.flatten("found"), F.flatten("new"), lambda a, b: a["text"] != b), lambda x: x))
    rebuilt = F.array_join(
        F.zip_with(F.split("text", FOUND, -1), "new", lambda a, b: F.concat(a, F.coalesce(F.array_join(b, ""), F.lit("")))), ""
    )
    some = F.size("found") > 0
    return marked.select(id_col, "text", "found", F.when(some, new).alias("new")).select(
        id_col,
        F.when(F.col("new").isNotNull(), rebuilt).otherwise(F.col("text")).alias("text"),
        F.when(F.col("new").isNotNull(), changed).otherwise(0).alias("n_replaced"),
    )
