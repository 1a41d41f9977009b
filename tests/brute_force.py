"""Sequential, in-memory reference implementations used to verify the Spark code."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass


@dataclass
class ParsedFile:
    names: list[str]
    header_pipes: int
    width: int
    n_lines: int
    records: list[list[str]]


def pieces(text: str) -> list[str]:
    return text.rstrip().removesuffix("|").split("|")


def is_complete(text: str, width: int) -> bool:
    return text.count("|") + text.rstrip().endswith("|") > width


def parse_file(data: bytes, trust_header: bool = False) -> ParsedFile | None:
    """Infer a file's layout and group its lines into records. Return None if it is not UTF-8."""
    try:
        header, *body = data.decode("utf-8-sig").splitlines()
    except UnicodeDecodeError:
        return None
    header_pipes = header.count("|")
    terminated_pipe_counts = {
        line.count("|") for line in body if line.rstrip().endswith("|")
    }
    width = (
        len(pieces(header))
        if trust_header
        else header_pipes + (header_pipes + 1 in terminated_pipe_counts)
    )
    records = [[]]
    for line in body:
        records[-1].append(line)
        if is_complete("".join(records[-1]), width):
            records.append([])
    non_blank_records = [lines for lines in records if "".join(lines).strip()]
    return ParsedFile(
        pieces(header), header_pipes, width, len(body) + 1, non_blank_records
    )


def assemble_file_bytes(rows) -> dict[int, bytes]:
    """Reassemble each file's contents from ``(file_id, line_no, content)`` rows."""
    lines_by_file = defaultdict(list)
    for file_id, _, content in sorted(rows, key=lambda row: tuple(row[:2])):
        lines_by_file[file_id].append(bytes(content) + b"\n")
    return {file_id: b"".join(lines) for file_id, lines in lines_by_file.items()}


def repair_records(files: dict[int, bytes], trust_header: bool = False) -> list[tuple]:
    """Return repaired records as ``(file_id, record_no, record, n_lines, n_pipes)`` rows."""
    parsed = {
        file_id: parse_file(data, trust_header) for file_id, data in files.items()
    }
    return [
        (file_id, record_no, "".join(lines), len(lines), "".join(lines).count("|"))
        for file_id, file in parsed.items()
        if file
        for record_no, lines in enumerate(file.records, 1)
    ]


def find_connected_components(
    nodes: list[str], edges: list[tuple]
) -> list[tuple[str, str, int]]:
    """Return ``(node, smallest node in its component, component size)`` for each node."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    rows, unvisited = [], set(nodes)
    while unvisited:
        visited, frontier = set(), {min(unvisited)}
        while frontier:
            visited |= frontier
            frontier = (
                set().union(*(neighbours[vertex] for vertex in frontier)) - visited
            )
        component = sorted(visited & unvisited)
        rows += [(node, component[0], len(component)) for node in component]
        unvisited -= visited
    return rows
