"""Format-preserving pseudonymization of names and phone numbers, deterministic for a given value and key."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    decode,
    length,
    lit,
    lpad,
    overlay,
    pmod,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from docketbell.functions.columns import ColumnOrName
from docketbell.functions.phones import e164, is_dialable

# Unknown-name placeholders and generational suffixes. They are not identifying, and jobs match on them.
PRESERVED_WORDS = ("FNU", "LNU", "JR", "SR", "II", "III", "IV")

# In every area code, 555-0100 to 555-0199 are reserved for fictional use.
RESERVED_PREFIX = "55501"

# Inclusive bounds of contiguous letter ranges. Each letter is replaced within its range; the last is the fallback.
_ALPHABETS = (
    "AZ",
    "az",
    "\u0391\u03a1",  # Greek uppercase
    "\u03b1\u03c9",  # Greek lowercase
    "\u0410\u042f",  # Cyrillic uppercase
    "\u0430\u044f",  # Cyrillic lowercase
    "\u05d0\u05ea",  # Hebrew
    "\u0621\u063a",  # Arabic, hamza to ghain
    "\u0641\u064a",  # Arabic, feh to yeh
    "\u0905\u0939",  # Devanagari
    "\u1ea0\u1ef9",  # Vietnamese
    "\u3041\u3096",  # Hiragana
    "\u30a1\u30fa",  # Katakana
    "\u4e00\u9fa5",  # Han
    "\uac00\ud7a3",  # Hangul
    "\u014a\u0177",  # Accented Latin
)

_WORD = r"[A-Za-z]+|[\p{L}&&[^\x00-\xFF]]+"

# Capture the separators around the ten digits of a dialable number. The first group includes any country code.
_SEPARATOR = r"\P{Alnum}*+"
_SEPARATOR_GROUPS = (
    rf"\A(?<gap0>{_SEPARATOR}1??{_SEPARATOR})"
    + "".join(rf"\d(?<gap{n}>{_SEPARATOR})" for n in range(1, 11))
    + r"(?!\d)"
)
_PHONE_REPLACEMENT_TEMPLATE = r"\${gap0}" + "".join(
    rf"${n}\${{gap{n}}}" for n in range(1, 11)
)


def pseudonymize_name(name: ColumnOrName, key: str) -> Column:
    """Replace the letters of a name, skipping words in `PRESERVED_WORDS`.

    ASCII words keep their length and case, and words that match case-insensitively still match afterwards. Spaces,
    punctuation, combining marks and non-ASCII Latin-1 letters (which make up mojibake) are left unchanged.
    """

    def pseudonymize_token(token: Column) -> Column:
        is_identifying = token.rlike(_WORD) & ~token.rlike(
            rf"\A(?i:{'|'.join(PRESERVED_WORDS)})\z"
        )
        return when(is_identifying, _pseudonymize_word(token, key)).otherwise(token)

    return array_join(
        transform(
            regexp_extract_all(name, lit(f"(?s){_WORD}|."), 0), pseudonymize_token
        ),
        "",
    )


def pseudonymize_phone(phone: ColumnOrName, key: str) -> Column:
    """Replace a dialable number with a reserved fictional number, preserving punctuation.

    All other digits above 1 are masked as 1, so real numbers cannot leak through notes or malformed entries.
    """
    hashed_digits = pmod(xxhash64(lit(key), e164(phone)), lit(80_000)) + 20_000
    reserved_number = overlay(hashed_digits.cast("string"), lit(RESERVED_PREFIX), 4, 0)
    template = regexp_replace(reserved_number, "(.)" * 10, _PHONE_REPLACEMENT_TEMPLATE)
    masked = translate(phone, "23456789", "11111111")
    return when(
        is_dialable(phone), regexp_replace(masked, lit(_SEPARATOR_GROUPS), template)
    ).otherwise(masked)


def is_real_number(phone: ColumnOrName = "phone_number") -> Column:
    """Check whether the number is dialable and outside the reserved range, so an SMS could reach a real person."""
    return is_dialable(phone) & (
        substring(e164(phone), -7, len(RESERVED_PREFIX)) != RESERVED_PREFIX
    )


def _pseudonymize_word(word: Column, key: str) -> Column:
    """Shift each letter by a keyed hash of the word length and the preceding letters.

    ASCII words of equal length keep their common prefix length, and distinct ASCII words never collide.
    """

    def append_letter(acc: Column, letter: Column) -> Column:
        text = concat(acc["text"], _substitute_letter(letter, acc["draw"]))
        return struct(
            text.alias("text"), xxhash64(acc["draw"], upper(letter)).alias("draw")
        )

    initial_state = struct(
        lit("").alias("text"), xxhash64(lit(key), length(word)).alias("draw")
    )
    return aggregate(split(word, ""), initial_state, append_letter)["text"]


def _substitute_letter(letter: Column, hash_value: Column) -> Column:
    def rotate_in_range(first: str, last: str) -> Column:
        size = ord(last) - ord(first) + 1
        shift = 1 + pmod(hash_value, lit(size - 1))
        return ord(first) + pmod(F.ascii(letter) - ord(first) + shift, lit(size))

    candidates = [
        when(letter.between(*alphabet), rotate_in_range(*alphabet))
        for alphabet in _ALPHABETS[:-1]
    ]
    code_point = coalesce(*candidates, rotate_in_range(*_ALPHABETS[-1]))
    return decode(unhex(lpad(F.hex(code_point), 4, "0")), "UTF-16BE")
