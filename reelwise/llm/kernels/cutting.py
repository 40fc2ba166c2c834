"""Remove or replace spans in texts."""

from collections.abc import Iterable

import pyarrow as pa

from reelwise.llm.kernels.texts import as_bytes


def merged(spans: Iterable[dict] | None) -> list[dict]:
    """Merge overlapping or adjacent spans and return them sorted by start offset."""
    merged_spans = []
    for start, end in sorted((span["start"], span["end"]) for span in spans or ()):
        if merged_spans and start <= merged_spans[-1]["end"]:
            merged_spans[-1]["end"] = max(merged_spans[-1]["end"], end)
        else:
            merged_spans.append({"start": start, "end": end})
    return merged_spans


def _slices_between_runs(text: str | bytes, runs: list[dict]) -> list:
    starts = [0, *(run["end"] for run in runs)]
    ends = [*(run["start"] for run in runs), len(text)]
    return [text[start:end] for start, end in zip(starts, ends)]


def replace_characters(replacement: str, texts: pa.Array, spans: pa.ListArray) -> dict:
    rows = zip(texts.to_pylist(), spans.to_pylist())
    return {
        "text": [
            text and replacement.join(_slices_between_runs(text, merged(row_spans)))
            for text, row_spans in rows
        ]
    }


def remove_bytes(texts: pa.Array, spans: pa.ListArray) -> dict:
    runs = [merged(row_spans) for row_spans in spans.to_pylist()]
    kept_bytes = [
        b"".join(_slices_between_runs(text, row_runs))
        for text, row_runs in zip(as_bytes(texts).to_pylist(), runs)
    ]
    return {"removed_spans": runs, "kept_bytes": kept_bytes}
