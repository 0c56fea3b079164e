"""SQL expressions for parsing a task log."""

from __future__ import annotations

from quayside.functions.sql_text import bind

ERROR_MARKER = "ERROR"

# Total lines reported per error: the error line plus its trailing context.
CONTEXT_LINES = 3


def has_error(text: str) -> str:
    """Check whether a log or line contains the error marker (case-sensitive substring match)."""
    return f"contains({text}, '{ERROR_MARKER}')"


def log_lines(content: str) -> str:
    """Split a log on LF, CRLF or CR. A trailing newline does not add an empty line."""
    lines = r"split(IF(endswith(text, '\n'), left(text, length(text) - 1), text), '\n')"
    return bind(_normalize_newlines(content), "text", lines)


def error_blocks(content: str) -> str:
    """Extract each error line with its context, as an array of ``(line_no, lines)`` in log order."""
    block = (
        f"named_struct('line_no', i + 1, 'lines', slice(lines, i + 1, {CONTEXT_LINES}))"
    )
    blocks = f"array_compact(transform(lines, (line, i) -> IF({has_error('line')}, {block}, NULL)))"
    return f"IF({has_error(content)}, {bind(log_lines(content), 'lines', blocks)}, array())"


def error_line_count(content: str) -> str:
    """Count the lines that contain the error marker; 0 for a null log."""
    return rf"IF({has_error(content)}, regexp_count({content}, r'{ERROR_MARKER}[^\r\n]*'), 0)"


def error_summary(blocks: str) -> str:
    """Format error blocks as a single line for the error table: ``[[a, b, c], [d, e]]``.

    Single quotes are removed, and ``:,`` is replaced with a period.
    """
    rendered = (
        f"transform({blocks}, block -> concat('[', array_join(block.lines, ', '), ']'))"
    )
    return rf"replace(replace(concat('[', array_join({rendered}, ', '), ']'), '\'', ''), ':,', '.')"


def last_error_message(blocks: str) -> str:
    """Return the last non-empty line of the last error block."""
    return f"try_element_at(array_remove(try_element_at({blocks}, -1).lines, ''), -1)"


def last_error_entry(content: str) -> str:
    """Return the lines of the last error entry, excluding blank and indented lines; null if there is no error.

    An entry extends until the next line starting with a bracketed timestamp, regardless of stack trace length.
    The marker must match as a whole word, like a log level, so names such as ``ON_ERROR`` are ignored.
    """
    entry_pattern = rf"(?md)^.*\b{ERROR_MARKER}\b.*(?:\n(?!\[).*)*+"
    entries = (
        f"regexp_extract_all({_normalize_newlines(content)}, r'{entry_pattern}', 0)"
    )
    return rf"regexp_extract_all(try_element_at({entries}, -1), r'(?md)\A.+|^\S.*', 0)"


def mask_numbers(message: str) -> str:
    """Replace each sequence of digits in the message with a single ``#``."""
    return f"regexp_replace({message}, '[0-9]+', '#')"


def _normalize_newlines(content: str) -> str:
    return rf"replace(replace({content}, '\r\n', '\n'), '\r', '\n')"
