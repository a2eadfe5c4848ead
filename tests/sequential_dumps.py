"""Sequential reference implementations of SQL dump parsing and conversion for tests."""

import codecs
import re
from collections.abc import Iterator
from datetime import datetime
from decimal import Decimal
from operator import itemgetter
from typing import NamedTuple

_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16le",
    codecs.BOM_UTF16_BE: "utf-16be",
}
_TOKEN = re.compile(r"N?'(?:[^']|'')*'|\[[^\]]*\]|[+-]?[\d.]+(?:[eE][+-]?\d+)?|\w+|\S")


def detect_charset(content: bytes) -> str:
    for bom, charset in _BOM_ENCODINGS.items():
        if content.startswith(bom):
            return charset
    if b"\0" in content[:2]:
        return "utf-16le" if content[1:2] == b"\0" else "utf-16be"
    if content.isascii():
        return "us-ascii"
    return (
        "utf-8" if content.decode(errors="ignore").encode() == content else "iso-8859-1"
    )


def decode_dump(content: bytes) -> str | None:
    """Decode a dump and strip its BOM. Return None if decoding fails."""
    try:
        return content.decode(detect_charset(content)).removeprefix("\ufeff")
    except UnicodeDecodeError:
        return None


def numbered_lines(content: bytes) -> list[tuple[int, str]]:
    *terminated, last = (decode_dump(content) or "").split("\n")
    return list(
        enumerate(
            [line.removesuffix("\r") for line in terminated] + [last] * bool(last), 1
        )
    )


def load_sample_dumps(duck, table: str = "dump_files") -> dict[str, bytes]:
    return dict(duck.sql(f"SELECT file_path, raw_bytes FROM {table}").fetchall())


def first_word(line: str) -> str:
    return re.match(r"\w*", line, re.ASCII)[0]


def is_dropped(line: str) -> bool:
    return not line.strip(" \t") or first_word(line) in ("USE", "GO", "SET")


def has_balanced_quotes(line: str) -> bool:
    return line.count("'") % 2 == line.count('"') % 2 == 0


def convert_line(line: str, schema: str) -> str:
    segments = line.split("'")
    for index in range(0, len(segments), 2):
        code = re.sub(r"(?a)\b(datetime|DateTime)\b", "\0", segments[index])
        code = code.replace("[\0]", "\0").replace("\0", "timestamp")
        for type_name in ("int", "tinyint", "uniqueidentifier"):
            code = code.replace(f"[{type_name}]", "int")
        code = code.replace("[varchar]", "varchar")
        for clause in (" ON [PRIMARY]", "ON [PRIMARY]", " ROWGUIDCOL", "ROWGUIDCOL"):
            code = code.replace(clause, "")
        code = re.sub(r"(?s)\[(.*?)\]", r'"\1"', code)
        if index + 1 < len(segments):
            code = code.removesuffix("N")
        code = re.sub(r'"[^"]*"(?=\.)', f'"{schema}"', code)
        segments[index], *after_with = re.split(r"(?a)\bWITH\b", code)
        if after_with:
            del segments[index + 1 :]
            break
    result = "'".join(segments).rstrip(" ")
    if not result.endswith((";", ",", "(")):
        result += ";"
    if (
        first_word(result) == "INSERT"
        and first_word(result[6:].lstrip()).upper() != "INTO"
    ):
        result = "INSERT INTO" + result[6:]
    return result


def convert_line_minimal(line: str, schema: str) -> str:
    segments = line.split("'")
    for index in range(0, len(segments), 2):
        code = re.sub(r"(?s)\[dbo\]\.\[(.*?)\]", rf"{schema}.\1", segments[index])
        code = code.replace("[", '"').replace("]", '"')
        segments[index] = code.removesuffix("N") if index + 1 < len(segments) else code
    return "'".join(segments)


def split_statements(content: bytes) -> Iterator[tuple[int, int, str, bool]]:
    """Yield (start line, end line, text, whether single quotes balance) for each statement."""
    buffer, quote_count = [], 0
    lines = numbered_lines(content)
    for line_no, line in lines:
        buffer.append(line)
        quote_count += line.count("'")
        if quote_count % 2 == 0 or line_no == len(lines):
            yield line_no - len(buffer) + 1, line_no, "\n".join(
                buffer
            ), quote_count % 2 == 0
            buffer = []


def cells(statement: str) -> list[tuple[str, str, str | None]]:
    """Parse an INSERT statement into (table, column, value) tuples."""
    tokens = _TOKEN.findall(statement)
    token_types = "".join(map(_classify_token, tokens))
    value_pattern = r"(v|C\(vA[wn](\([vw,]+\))?\))"
    if not re.fullmatch(
        rf"IT?n\.n\(n(,n)*\)V\({value_pattern}(,{value_pattern})*\);?", token_types
    ):
        return []
    values_start = token_types.index("V")
    _, table, *columns = (
        token[1:-1] for token in tokens[:values_start] if token[0] == "["
    )
    positions = [
        m.start() + m[0].index("v") for m in re.finditer(value_pattern, token_types)
    ]
    values = [_parse_constant(tokens[pos]) for pos in positions]
    return (
        [(table, *cell) for cell in zip(columns, values)]
        if len(columns) == len(values)
        else []
    )


def _classify_token(token: str) -> str:
    keywords = {
        "INSERT": "I",
        "INTO": "T",
        "VALUES": "V",
        "CAST": "C",
        "AS": "A",
        "NULL": "v",
    }
    if len(token) > 1 and token[-1] in "']":
        return "v" if token[-1] == "'" else "n"
    if re.match(r"[+-]?\.?\d", token):
        return "v"
    return keywords.get(token.upper(), "w" if token[0].isalnum() else token)


def _parse_constant(token: str) -> str | None:
    if token.endswith("'"):
        return token.removeprefix("N")[1:-1].replace("''", "'")
    return None if token.upper() == "NULL" else token


def split_sql_script(script: str) -> list[tuple[int, str, bool]]:
    """Return (number, text, is_complete) per statement, handling comments and quoted identifiers."""
    statements = [""]
    closing_quote = None
    comment_depth = 0
    pos = 0
    while pos < len(script):
        char = script[pos]
        pair = script[pos : pos + 2]
        step = 1
        if closing_quote:
            step += pair == 2 * closing_quote
            statements[-1] += script[pos : pos + step]
            closing_quote = (
                None if (char, step) == (closing_quote, 1) else closing_quote
            )
        elif pair == "/*" or (comment_depth and pair == "*/"):
            statements[-1] += "" if comment_depth else " "
            comment_depth = comment_depth + (1 if pair == "/*" else -1)
            step = 2
        elif pair == "--" and not comment_depth:
            statements[-1] += " "
            step = len(re.compile(r"[^\n]*").match(script, pos)[0])
        elif not comment_depth:
            word = (
                first_word(script[pos : pos + 7])
                if not pos or script[pos - 1] == "\n"
                else ""
            )
            if char == ";" or word.upper() in "USE GO SET CREATE ALTER INSERT".split():
                statements.append("")
            statements[-1] += char.strip(";")
            closing_quote = {"'": "'", '"': '"', "[": "]"}.get(char)
        pos += step
    is_complete = [True] * (len(statements) - 1) + [
        not (closing_quote or comment_depth)
    ]
    trimmed = zip((text.strip(" \t\n") for text in statements), is_complete)
    return [
        (number, *entry)
        for number, entry in enumerate(filter(itemgetter(0), trimmed), 1)
    ]


class TableDefinition(NamedTuple):
    """A table's schema: ordered column ``types``, non-nullable (``required``) columns and keys."""

    types: dict[str, str]
    required: set[str]
    primary: list[str]
    foreign: set[tuple]


def definitions(files: dict[str, bytes]) -> dict[str, TableDefinition]:
    """Parse table definitions from DDL scripts. Assumes one column or key constraint per line."""
    tables, constraints = {}, []
    for path in sorted(files):
        current_table = None
        for _, _, text, _ in split_statements(files[path]):
            identifiers = re.findall(r"\[(.*?)\]", text)
            stripped = text.lstrip()
            if stripped.startswith("CREATE TABLE"):
                current_table = (
                    identifiers[1],
                    TableDefinition({}, set(), [], set()),
                    [],
                )
            elif stripped.startswith("ALTER TABLE"):
                constraints.append((identifiers[1], text))
            elif current_table and stripped.startswith(")"):
                if tables.setdefault(*current_table[:2]) is current_table[1]:
                    constraints += current_table[2]
                current_table = None
            elif current_table and stripped.startswith("CONSTRAINT"):
                current_table[2].append((current_table[0], text))
            elif current_table and len(identifiers) > 1:
                current_table[1].types[identifiers[0]] = identifiers[1].lower()
                current_table[1].required.update(identifiers[: "NOT NULL" in text])
    for table, text in (
        constraint for constraint in constraints if constraint[0] in tables
    ):
        key_columns = [
            tuple(re.findall(r"\[(.*?)\]", s)) for s in re.findall(r"\((\[.*?)\)", text)
        ]
        if "FOREIGN KEY" in text:
            tables[table].foreign.add(
                (*key_columns, re.search(r"REFERENCES .*?\.\[(.*?)\]", text)[1])
            )
        else:
            tables[table].primary[:] = key_columns[0]
            tables[table].required.update(key_columns[0])
    return tables


def to_typed_literal(value: str, type_name: str) -> tuple[str, str]:
    """Return a value's lexical form and XSD datatype. Invalid values fall back to xsd:string."""
    if type_name.endswith("int") and re.fullmatch("-?[0-9]+", value):
        return str(int(value)), "xsd:integer"
    if type_name in ("decimal", "numeric") and re.fullmatch(
        r"-?[0-9]+(\.[0-9][0-9]?)?", value
    ):
        return f"{Decimal(value):z.2f}", "xsd:decimal"
    if type_name == "bit" and value in ("0", "1"):
        return ("false", "true")[int(value)], "xsd:boolean"
    if "date" in type_name and re.fullmatch(
        r"[\d-]{10}([ T][\d:]{8}(\.\d{1,6})?)?", value
    ):
        try:
            return datetime.fromisoformat(value).isoformat(), "xsd:dateTime"
        except ValueError:
            return value, "xsd:string"
    return value, "xsd:string"
