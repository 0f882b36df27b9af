"""A sequential, character-by-character parser for malformed post files, used as a reference for the parallel reader."""

import re
from collections.abc import Iterator, Sequence


def recover_records(lines: Sequence[str]) -> Iterator[tuple]:
    """Yield ``(record_no, status, *values)`` for each record after the header."""
    lines, line_idx, record_no = [line.removesuffix("\r") for line in lines], 1, 0
    while line_idx < len(lines):
        fields, n_lines = _fields(lines, line_idx)
        if lines[line_idx]:
            record_no += 1
            status = _record_status(fields)
            values = [
                field or None
                for field in (fields if status == "loaded" else []) + [""] * 7
            ][:7]
            yield record_no, status, *(
                int(value) if value and i in (0, 2) else value
                for i, value in enumerate(values)
            )
        line_idx += n_lines


def _fields(lines: Sequence[str], start_idx: int) -> tuple[list[str] | None, int]:
    fields, state = [""], "start"
    for line_idx in range(start_idx, len(lines)):
        if line_idx > start_idx and re.match("[0-9]{10,}\t", lines[line_idx]):
            break
        for character in lines[line_idx]:
            if character == '"' and state != "plain":
                fields[-1] += '"' * (state == "closed")
                state = "closed" if state == "quoted" else "quoted"
            elif character == "\t" and state != "quoted":
                fields, state = [*fields, ""], "start"
            else:
                fields[-1] += character
                state = "quoted" if state == "quoted" else "plain"
        if state != "quoted":
            return fields, line_idx + 1 - start_idx
        fields[-1] += "\n"
    return None, 1


def _record_status(fields: list[str] | None) -> str:
    if fields is None:
        return "unclosed_quote"
    if len(fields) > 7:
        return "too_many_fields"
    for status, field in zip(("bad_post_id", "bad_user_id"), fields[::2], strict=False):
        if field and not (
            re.fullmatch("-?[0-9]+", field) and -(2**63) <= int(field) < 2**63
        ):
            return status
    return "loaded"
