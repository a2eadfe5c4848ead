"""Line-by-line N-Triples and Turtle parsers used as reference implementations in tests."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from pathlib import Path

_ESCAPE = re.compile(r"\\(?:u([0-9A-Fa-f]{4})|U([0-9A-Fa-f]{8})|([tbnrf\"'\\]))")
# Unlike Unicode, Python treats the four separators U+001C to U+001F as whitespace.
_NAME_CHAR = r"""(?:[^\s"'<>]|[\x1c-\x1f])"""
_SIMPLE_ESCAPES = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f"}


class MalformedLineError(Exception):
    """Raised when a line does not match the expected grammar."""


class LineScanner:
    """Consumes tokens from a line, left to right."""

    def __init__(self, line: str):
        self.line, self.position = line, 0

    def take(self, pattern: str) -> str | None:
        match = re.compile(pattern).match(self.line, self.position)
        if match:
            self.position = match.end()
        return match and match[0]

    def expect(self, pattern: str) -> str:
        if (token := self.take(pattern)) is None:
            raise MalformedLineError(self.line)
        return token

    def iri(self) -> str:
        return unescape(self.expect(r'<([^\x00-\x20<>"{}|^`\\]|\\[uU])*>')[1:-1])

    def literal_or(self, parse_resource, parse_datatype) -> tuple:
        if (text := self.take(r'"([^"\\\n\r]|\\.)*"')) is None:
            return parse_resource(), None, None
        datatype = parse_datatype() if self.take(r"\^\^") else None
        lang_tag = None if datatype else self.take(r"@[a-zA-Z]+(-[a-zA-Z0-9]+)*")
        return unescape(text[1:-1]), datatype or "xsd:string", lang_tag and lang_tag[1:]


def unescape(text: str) -> str:
    if "\\" in _ESCAPE.sub("", text):
        raise MalformedLineError(text)
    return _ESCAPE.sub(
        lambda m: (
            _SIMPLE_ESCAPES.get(m[3], m[3]) if m[3] else chr(int(m[1] or m[2], 16))
        ),
        text,
    )


@dataclass
class ParsedDocument:
    """Triples keyed by line number, plus the line numbers of non-triple and malformed lines."""

    triples: dict[int, tuple] = field(default_factory=dict)
    other: list[int] = field(default_factory=list)
    bad: list[int] = field(default_factory=list)


def read_ntriples(lines: dict[int, str]) -> ParsedDocument:
    def parse_node() -> str:
        return scanner.take(r"_:\w([\w.-]*[\w-])?") or scanner.iri()

    document = ParsedDocument()
    for line_no, line in sorted(lines.items()):
        scanner = LineScanner(line)
        if scanner.take(r"[ \t]*(#[^\r\n]*)?\Z") is not None:
            document.other.append(line_no)
            continue
        try:
            terms = []
            for parse in (
                parse_node,
                scanner.iri,
                lambda: scanner.literal_or(parse_node, scanner.iri),
            ):
                scanner.take(r"[ \t]*")
                terms.append(parse())
            scanner.expect(r"[ \t]*\.[ \t]*(#[^\r\n]*)?\Z")
            document.triples[line_no] = (terms[0], terms[1], *terms[2])
        except MalformedLineError:
            document.bad.append(line_no)
    return document


def read_turtle(lines: dict[int, str]) -> ParsedDocument:
    def parse_name() -> str:
        if (prefixed_name := scanner.take(f"{_NAME_CHAR}*:{_NAME_CHAR}*")) is None:
            return scanner.iri()
        prefix, _, local_name = prefixed_name.partition(":")
        return prefixes[prefix] + local_name if prefix in prefixes else prefixed_name

    document = ParsedDocument()
    prefixes = {}
    previous_triple = None
    for line_no, line in sorted(lines.items()):
        scanner = LineScanner(line)
        try:
            if not line:
                document.other.append(line_no)
            elif scanner.take("@prefix "):
                prefix, namespace = scanner.expect(r"[^\s:]*: ")[:-2], scanner.iri()
                scanner.expect(r" \.\Z")
                prefixes[prefix] = namespace
                document.other.append(line_no)
            else:
                indent = len(scanner.take(r"\t{0,2}"))
                if indent and not previous_triple:
                    raise MalformedLineError(line)
                terms = list(previous_triple[:indent]) if indent else []
                while len(terms) < 2:
                    terms.append(
                        "rdf:type" if terms and scanner.take("a(?= )") else parse_name()
                    )
                    scanner.expect(" ")
                terms.extend(scanner.literal_or(parse_name, parse_name))
                scanner.expect(r" [.;,]\Z")
                previous_triple = document.triples[line_no] = tuple(terms)
        except MalformedLineError:
            document.bad.append(line_no)
    return document


def load_turtle_file(path: Path) -> list[tuple]:
    """Assert that an output file is valid Turtle and return its triples."""
    *lines, trailing_text = path.read_bytes().decode().split("\n")
    assert trailing_text == ""
    for line, next_line in zip(lines, [*lines[1:], ""]):
        assert line[-1] == ".;,"[len(next_line) - len(next_line.lstrip("\t"))]
    declared_prefixes = {
        line.split()[1] for line in lines if line.startswith("@prefix")
    }
    for line in lines:
        unquoted_text = re.sub(r'"([^"\\]|\\.)*"|<[^>]*>', " ", line)
        for prefix, local_name in re.findall(r"(\w*:)(\S*)", unquoted_text):
            assert prefix in declared_prefixes
            assert re.fullmatch(r"(?![.-])([\w.-]|%[0-9A-F]{2})*(?<!\.)", local_name)
    document = read_turtle(dict(enumerate(lines, 1)))
    assert not document.bad
    return list(document.triples.values())


def load_sample_files(duck, name_pattern: str) -> dict[str, dict[int, str]]:
    """Return the numbered lines of each sample file whose basename matches ``name_pattern``."""
    files = defaultdict(dict)
    for path, line_no, line in duck.sql(
        "SELECT * EXCLUDE landed_at FROM rdf_lines"
    ).fetchall():
        if re.fullmatch(name_pattern, path.rpartition("/")[2]):
            files[path][line_no] = line
    return files
