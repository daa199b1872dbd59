"""Replace personal data by keyed pseudonyms of the same format.

Card numbers, phone and social security numbers, IPv4 addresses and dates are
checked and then permuted within their own format by a Feistel network, so a
card number becomes another valid card number of that length.  A permutation
never joins two values, and equal values stay equal in every document, so
records remain linked.  With the key, ``restore`` takes the numbers back.
Mail names have no fixed format; a keyed hash takes their place.

All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

#: What can be personal data, by kind.  Earlier kinds win where both fit.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)",
    "date": r"(?<![\w.])(?:(?:19|20)\d\d-\d\d-\d\d|\d\d?[./]\d\d?[./](?:19|20)\d\d)(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
    "card": r"(?<![\w-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\)[ ]?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)",
}
ANY = "|".join(PATTERNS.values())

#: Days from 1900-01-01 to 2099-12-31, as a product of the two parts that are permuted.
DAY_PARTS = (17, 4297)


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with a name for a value that it uses more than once."""
    return f"transform(array({value}), {name} -> {body})[0]"


class _Cipher:
    """SQL expressions that permute values with a key, forwards or back."""

    def __init__(self, key: str, back: bool):
        self.key, self.sign = _quoted(key), "-" if back else "+"
        self.rounds = f"sequence({ROUNDS - 1}, 0, -1)" if back else f"sequence(0, {ROUNDS - 1})"

    def hashed(self, *parts: str) -> str:
        return f"sha2(concat_ws('|', {', '.join([self.key, *parts])}), 256)"

    def pair(self, kind: str, left: str, right: str, lefts: str, rights: str) -> str:
        """Permute a pair of numbers below ``lefts`` and ``rights``."""
        step = lambda x: f"cast(conv(substring({self.hashed(kind, lefts, rights, 'i', x)}, 1, 14), 16, 10) as bigint)"
        return (f"aggregate({self.rounds}, named_struct('l', cast({left} as bigint), 'r', cast({right} as bigint)), (s, i) -> if(i % 2 = 0, "
                f"named_struct('l', pmod(s.l {self.sign} {step('s.r')}, cast({lefts} as bigint)), 'r', s.r), "
                f"named_struct('l', s.l, 'r', pmod(s.r {self.sign} {step('s.l')}, cast({rights} as bigint)))))")

    def digits(self, kind: str, d: str) -> str:
        """Permute a string of two or more digits within its length."""
        a, b = f"(length({d}) div 2)", f"(length({d}) - length({d}) div 2)"
        pair = self.pair(kind, f"substring({d}, 1, {a})", f"substring({d}, {a} + 1)", f"pow(10, {a})", f"pow(10, {b})")
        return _let("x", pair, f"concat(lpad(cast(x.l as string), {a}, '0'), lpad(cast(x.r as string), {b}, '0'))")


def _check_digit(d: str) -> str:
    """The Luhn digit that completes a string of digits."""
    doubled = f"cast(substring({d}, -i, 1) as int) * (1 + i % 2)"
    return f"cast(pmod(-aggregate(transform(sequence(1, length({d})), i -> ({doubled}) div 10 + ({doubled}) % 10), 0L, (a, x) -> a + x), 10) as string)"


def _refilled(m: str, d: str) -> str:
    """The characters of ``m`` with its digits taken from ``d`` in turn."""
    return (f"array_join(transform(sequence(1, length({m})), i -> if(substring({m}, i, 1) rlike '[0-9]', "
            f"substring({d}, length(regexp_replace(substring({m}, 1, i), '[^0-9]', '')), 1), substring({m}, i, 1))), '')")


def _replacement(cipher: _Cipher) -> str:
    """SQL for the kind and the pseudonym of the match ``m`` with the digits ``d``; null where a check fails."""
    is_kind = lambda kind: f"m rlike {_quoted('^(?:' + PATTERNS[kind] + ')$')}"
    result = lambda kind, value: f"named_struct('kind', '{kind}', 'value', {value})"
    octet = lambda k: f"cast(split(m, '[.]')[{k}] as int)"
    ip = _let("y", cipher.pair("'ip'", f"{octet(0)} * 256 + {octet(1)}", f"{octet(2)} * 256 + {octet(3)}", "65536", "65536"),
              "concat_ws('.', y.l div 256, y.l % 256, y.r div 256, y.r % 256)")
    form = "case when m like '%-%' then 'yyyy-MM-dd' when m rlike '^[0-9]{2}[./][0-9]{2}' then concat('dd', substring(m, 3, 1), 'MM', substring(m, 3, 1), 'yyyy') " \
           "when m like '%/%' then 'd/M/yyyy' else 'd.M.yyyy' end"
    a, b = DAY_PARTS
    day = _let("y", cipher.pair("'date'", f"n % {a}", f"n div {a}", str(a), str(b)), f"date_add(date'1900-01-01', cast(y.l + {a} * y.r as int))")
    date = _let("f", form, _let("n", "datediff(cast(try_to_timestamp(m, f) as date), date'1900-01-01')",
                                f"if(n is null, null, {result('date', f'date_format({day}, f)')})"))
    body = "substring(d, 1, length(d) - 1)"
    card = _let("c", cipher.digits("'card'", body), _refilled("m", f"concat(c, {_check_digit('c')})"))
    # The digit or digits before a phone number's last ten tell its country and stay.  Area codes from 200 on stay there.
    split = cipher.pair("'phone'", "substring(b, 1, 5) - low", "substring(b, 6)", "if(low = 0, 20000, 80000)", "100000")
    ten = _let("low", "if(b < '2', 0, 20000)", _let("y", split, "concat(lpad(cast(y.l + low as string), 5, '0'), lpad(cast(y.r as string), 5, '0'))"))
    phone = _let("b", "substring(d, greatest(length(d) - 9, 1))", _let("c", f"if(length(b) = 10, {ten}, {cipher.digits(_quoted('phone'), 'b')})",
                 _refilled("m", "concat(substring(d, 1, length(d) - length(c)), c)")))
    # Areas 001 to 899 but 666, groups 01 to 99 and serials 0001 to 9999 are in use, and pseudonyms stay among them.
    area, group = "cast(substring(d, 1, 3) as int)", "cast(substring(d, 4, 2) as int)"
    social = _let("y", cipher.pair("'ssn'", f"({area} - if({area} > 666, 2, 1)) * 99 + {group} - 1", "substring(d, 6) - 1", str(898 * 99), "9999"),
                  "concat(lpad(cast(y.l div 99 + if(y.l div 99 >= 665, 2, 1) as string), 3, '0'), '-', lpad(cast(y.l % 99 + 1 as string), 2, '0'), '-', lpad(cast(y.r + 1 as string), 4, '0'))")
    mail = f"concat('u', substring({cipher.hashed(_quoted('mail'), 'lower(m)')}, 1, 15), substring(m, instr(m, '@')))"
    return f"""case
        when {is_kind('email')} then {result('email', mail if cipher.sign == '+' else 'm')}
        when {is_kind('ip')} then if(exists(split(m, '[.]'), o -> cast(o as int) > 255), null, {result('ip', ip)})
        when {is_kind('date')} then {date}
        when {is_kind('ssn')} then if(m rlike '^(000|666|9)|-00-|0000$', null, {result('ssn', social)})
        when {is_kind('card')} then if(right(d, 1) = {_check_digit(body)}, {result('card', card)}, null)
        else {result('phone', phone)} end"""


def _replaced(docs: DataFrame, cipher: _Cipher, text_col: str, found_col: str) -> DataFrame:
    matches = F.regexp_extract_all(text_col, F.lit(ANY), F.lit(0))
    digits = "regexp_replace(m, '[^0-9]', '')"
    new = f"transform(__found, m -> {_let('d', digits, _replacement(cipher))})"
    docs = docs.withColumn("__found", matches)
    docs = docs.withColumn("__new", F.expr(f"case when size(__found) > 0 then {new} end"))
    joined = (f"array_join(transform(split({text_col}, {_quoted(ANY)}), (p, i) -> "
              f"concat(p, coalesce(get(__new, i).value, get(__found, i), ''))), '')")
    docs = docs.withColumn(text_col, F.expr(f"case when __new is null then {text_col} else {joined} end"))
    docs = docs.withColumn(found_col, F.expr("coalesce(transform(filter(__new, x -> x is not null), x -> x.kind), array())"))
    return docs.drop("__found", "__new")


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", found_col: str = "found") -> DataFrame:
    """The same rows with personal data replaced in the text, and the kinds of what was replaced.

    Numbers must pass their checks (Luhn digit, octets up to 255, social security
    numbers in use, dates that exist, read day first where they end with the year); others stay.  A null
    text stays null and has no finds.  A column that has the name
    ``found_col`` is replaced.
    """
    return _replaced(docs, _Cipher(key, back=False), text_col, found_col)


def restore(docs: DataFrame, key: str, text_col: str = "text", found_col: str = "found") -> DataFrame:
    """Take numbers and dates back to what they were; mail names stay hashed."""
    return _replaced(docs, _Cipher(key, back=True), text_col, found_col)
