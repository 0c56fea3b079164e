"""Split CSV text into numbered records, for files of any size.

A record is the shortest well-formed sequence of lines. A line that does not start one becomes its own record, so a
stray or unclosed quote affects only that line. Lines are processed in blocks, whose record counts and quote states are
summarized, propagated through each file, and joined back. That join shuffles the text once, regardless of its size.
The only other text shuffled is the fragments of lines and records that span a boundary.

A *line blocks* DataFrame has the columns ``file_name``, ``modified_at``, ``block`` (the sort key within a file) and
``text`` (one or more complete lines, each with its line terminator).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.functions.csv_text import QUOTED_CONTENT_PATTERN
from quayside.functions.sql_text import bind, named
from quayside.operators.ordered import (
    preceding_max,
    next_non_null,
    running_total,
    with_window_columns,
)
from quayside.schemas.erp import LANDED_LINES
from quayside.sources.scratch import materialize

_FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"|[^",\n]*+)'
_REMAINING_FIELDS_PATTERN = rf"(?:,{_FIELD_PATTERN})*+\r?\n"
# Matches a line without quotes, a well-formed sequence of lines, or a single line as a fallback.
_RECORD_PATTERN = rf'[^"\n]*+\n|{_FIELD_PATTERN}{_REMAINING_FIELDS_PATTERN}|[^\n]*+\n'
# Matches text that starts inside a quoted field and completes a well-formed record.
_QUOTED_RECORD_END_PATTERN = rf'^{QUOTED_CONTENT_PATTERN}"{_REMAINING_FIELDS_PATTERN}'


def pieces_to_line_blocks(chunks_df: DataFrame) -> DataFrame:
    """Convert file chunks ``(file_name, piece_no, modified_at, content)`` to line blocks.

    A chunk may end anywhere. The lines between its first and last line feed form one block, and each line
    reassembled across chunk boundaries forms its own. One leading byte order mark is stripped, and a trailing line
    terminator does not produce an extra line.
    """
    head = r"left(content, instr(content, '\n'))"
    tail = r"substring_index(content, '\n', -1)"
    boundaries_df = chunks_df.select(
        "*", *named(head=head, tail=tail, lines=_count_newlines("content"))
    )
    inner_text = "substr(content, length(head) + 1, length(content) - length(head) - length(tail))"
    inner_df = boundaries_df.filter(
        r"locate('\n', content, length(head) + 1) > 0"
    ).select("*", *named(side="1", text=inner_text))
    columns = "file_name", "modified_at", "struct(piece_no, side) AS block", "text"
    reassembled_df = _reassemble_split_lines(materialize(boundaries_df.drop("content")))
    return inner_df.selectExpr(*columns).union(
        materialize(reassembled_df.selectExpr(*columns))
    )


def _reassemble_split_lines(boundaries_df: DataFrame) -> DataFrame:
    """Rebuild lines from ``head`` and ``tail`` fragments, ordering each before or after a chunk's inner lines."""
    counts_df = boundaries_df.select("file_name", "piece_no", "lines")
    totals_df = with_window_columns(
        counts_df, ["file_name"], ["piece_no"], {"lines_so_far": running_total("lines")}
    )
    fragments_df = boundaries_df.join(
        totals_df.drop("lines").hint("shuffle_hash"), ["file_name", "piece_no"]
    ).selectExpr(
        "* EXCEPT (head, tail)",
        "stack(2, lines_so_far - lines, head, lines_so_far, tail) AS (lines_before, text)",
    )
    lines_df = fragments_df.groupBy("file_name", "lines_before").agg(
        *named(
            piece_no="max(piece_no)",
            modified_at="max(modified_at)",
            joined=_concat_ordered("text", "piece_no"),
        )
    )
    is_terminated = r"endswith(line, '\n')"
    # Append CRLF to an unterminated last line so that a trailing carriage return is preserved as data.
    return (
        lines_df.select(
            "*",
            *named(
                line=r"IF(lines_before = 0, regexp_replace(joined, '^\ufeff', ''), joined)"
            ),
        )
        .filter("line != ''")
        .select(
            "*",
            *named(
                side=f"IF({is_terminated}, 0, 2)",
                text=rf"IF({is_terminated}, line, line || '\r\n')",
            ),
        )
    )


def line_blocks_to_records(blocks_df: DataFrame) -> DataFrame:
    """Convert line blocks to one ``LANDED_LINES`` row per record, numbered from 1 per file. Reads the input twice."""
    # A hash join avoids sorting the text, and both branches below reuse the same shuffle output.
    resolved_df = blocks_df.join(
        materialize(_resolve_block_states(blocks_df)).hint("shuffle_hash"),
        ["file_name", "block"],
    )
    reassembled_df = (
        _extract_record_fragments(resolved_df.filter("starts_inside OR ends_inside"))
        .filter("NOT is_whole")
        .groupBy("file_name", "line_no")
        .agg(
            *named(
                modified_at="max(modified_at)", line=_concat_ordered("line", "block")
            )
        )
    )
    return (
        _extract_record_fragments(resolved_df)
        .filter("is_whole")
        .select(*LANDED_LINES)
        .union(reassembled_df.select(*LANDED_LINES))
    )


def _summarize_blocks(blocks_df: DataFrame) -> DataFrame:
    """Parse each block from both start states: at a record boundary (``fresh``) and inside quotes (``resumed``).

    Each result counts the completed records (``ended``) and the trailing lines that end inside quotes (``open_lines``).
    ``closes`` indicates whether a record continued from an earlier block has a well-formed ending, and is null if
    that record spans the entire block.
    """
    open_lines = f"{_count_newlines('element_at(records, -1)')} - 1"
    parse_result = (
        f"named_struct('ended', size(records) - 1, 'open_lines', {open_lines})"
    )
    fresh, resumed = (
        bind(_cut(starts_inside, "true"), "records", parse_result)
        for starts_inside in ("false", "true")
    )
    closes_record = (
        f"IF(resumed.ended > 0, text RLIKE r'{_QUOTED_RECORD_END_PATTERN}', NULL)"
    )
    parsed_df = blocks_df.select("*", *named(fresh=fresh, resumed=resumed))
    return parsed_df.select(
        "file_name", "block", "fresh", "resumed", *named(closes=closes_record)
    )


def _resolve_block_states(blocks_df: DataFrame) -> DataFrame:
    """Determine whether each block starts and ends mid-record, and count the ``records`` ending in and before it.

    A block either resets the quote state (its end state is independent of its start state), preserves it or toggles it.
    A quote is therefore open after an odd number of toggles, counted from the last block that reset the state.
    """
    opens_quote = "(fresh.open_lines > 0)"
    summaries_df = materialize(_summarize_blocks(blocks_df)).select(
        "*",
        *named(
            flips=f"int({opens_quote})",
            settles=f"closes <=> false OR {opens_quote} = (resumed.open_lines > 0)",
        ),
    )
    is_quote_open = "(flips_so_far - flips - coalesce(flips_settled, 0)) % 2 = 1"
    starts_inside = f"{is_quote_open} AND coalesce(closes, next_closes, false)"
    parse_result = f"IF({starts_inside}, resumed, fresh)"
    ends_inside = f"{parse_result}.open_lines > 0 AND next_closes <=> true"
    # After a quote that is never properly closed, each line counts as a separate record.
    record_count = (
        f"{parse_result}.ended + IF({ends_inside}, 0, {parse_result}.open_lines)"
    )
    windowed_df = with_window_columns(
        summaries_df,
        ["file_name"],
        ["block"],
        {
            "flips_so_far": running_total("flips"),
            "next_closes": next_non_null("closes"),
        },
        {"flips_settled": preceding_max("IF(settles, flips_so_far - flips, NULL)")},
        {"records_so_far": running_total(record_count)},
    )
    state_columns = named(
        starts_inside=starts_inside, ends_inside=ends_inside, records=record_count
    )
    return windowed_df.select(
        "file_name",
        "block",
        *state_columns,
        *named(records_before=f"records_so_far - ({record_count})"),
    )


def _extract_record_fragments(resolved_df: DataFrame) -> DataFrame:
    """Explode blocks into one landed line per record fragment, flagging complete records with ``is_whole``."""
    fragments_df = resolved_df.selectExpr(
        "* EXCEPT (text)",
        f"posexplode({_cut('starts_inside', 'ends_inside')}) AS (place, part)",
    )
    is_continuation = "starts_inside AND place = 0"
    is_unterminated = "place = records"
    prefix_length = f"int({is_continuation})"
    suffix_length = rf"IF({is_unterminated} OR endswith(part, '\r\n'), 2, 1)"
    line = f"substr(part, {prefix_length} + 1, length(part) - {prefix_length} - {suffix_length})"
    is_complete = f"NOT ({is_continuation} OR {is_unterminated})"
    return fragments_df.select(
        "*",
        *named(line_no="records_before + place + 1", line=line, is_whole=is_complete),
    )


def _cut(starts_inside: str, ends_inside: str) -> str:
    """Build SQL splitting a block into records with terminators. Placeholder quotes replace text in adjacent blocks."""
    padded_text = (
        rf"""concat(IF({starts_inside}, '"', ''), text, IF({ends_inside}, '"\n', ''))"""
    )
    return f"regexp_extract_all({padded_text}, r'{_RECORD_PATTERN}', 0)"


def _count_newlines(text: str) -> str:
    return rf"octet_length({text}) - octet_length(replace({text}, '\n', ''))"


def _concat_ordered(column: str, order_by: str) -> str:
    return f"array_join(sort_array(collect_list(struct({order_by}, {column}))).{column}, '')"
