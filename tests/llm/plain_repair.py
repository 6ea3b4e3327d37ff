"""Reference implementation of conversation repair that searches over complete edit scripts."""

import hashlib
import heapq
import re
from itertools import pairwise

WHITE_SPACE = " \t\n\x0b\x0c\r"


def reference_repair_report(
    conv_id: int | None, rows: list[tuple[int | None, str, str]]
) -> tuple:
    """Return the expected `build_repair_report` row for one conversation's (turn, role, text) rows."""
    rows = sorted(
        rows,
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            row[1].encode(),
            row[2].encode(),
        ),
    )
    messages = [row[1:] for row in rows]
    turns = {turn for turn, _, _ in rows if turn is not None}
    faults = [
        _classify_fault(message, messages[:i]) for i, message in enumerate(messages)
    ]
    illegal_count = sum(
        x[:1] + y[:1] not in ("su", "ua", "au") for (x, _), (y, _) in pairwise(messages)
    )
    cost, script, repaired = _find_min_cost_script(messages, faults)
    digest = hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in repaired).encode()
    ).hexdigest()
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (
        conv_id,
        gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        illegal_count,
        cost,
        script,
        digest,
    )


def _classify_fault(
    message: tuple[str, str], previous_messages: list[tuple[str, str]]
) -> str | None:
    if not (stripped := message[1].strip(WHITE_SPACE)):
        return "blank"
    return (
        "duplicate"
        if message in previous_messages
        else None if stripped[-1] in ".!?" else "truncated"
    )


def _find_min_cost_script(
    messages: list[tuple[str, str]], faults: list[str | None]
) -> tuple[int, str, list]:
    """Search edit scripts by cost, breaking ties alphabetically, so the first complete script is optimal."""
    heap, min_costs = [(0, "", 0, [])], {}
    while True:
        cost, script, position, repaired = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or min_costs.setdefault((position, initials[-1:]), cost) < cost
        ):
            continue
        if position == len(messages) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, script, repaired
        edits = [(2, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(messages):
            edits.append((3, "D", 1, []))
        if position < len(messages) and faults[position] in (None, "truncated"):
            penalty = faults[position] == "truncated"
            edits.append((penalty, "K", 1, [messages[position]]))
            edits += [
                (2 + penalty, "R", 1, [(role, messages[position][1])])
                for role in ("user", "assistant")
            ]
        for edit_cost, opcode, step, new_messages in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    script + opcode,
                    position + step,
                    repaired + new_messages,
                ),
            )
