"""Byte-level BPE vocabularies, read from the JSON files of the `tokenizers` library."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

# A vocabulary encodes each byte as one printable character: these map to themselves, the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES, strict=True)) | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
)
BYTE_TO_UNICODE = [
    chr(codepoint)
    for codepoint in sorted(_CODEPOINT_TO_BYTE, key=_CODEPOINT_TO_BYTE.get)
]

# The normalizers and pre-tokenizers for which the split points used by `pretokens` are guaranteed to be safe.
_SUPPORTED_STEPS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class UnsupportedTokenizer(ValueError):
    """Raised when a tokenizer file uses a feature for which results could differ from the `tokenizers` library."""


@dataclass(frozen=True)
class Vocabulary:
    """The parsed contents of a tokenizer file.

    Attributes:
        ids: Mapping from each regular token string to its id.
        merges: The pairs of token strings to merge, in priority order.
        word_end: The suffix that marks the last token of a pre-token. It may be empty.
        special_ids: Mapping from each special token's text to its id.
        text_rules: The normalizer and pre-tokenizer configuration.
        decodes_to_bytes: Whether decoding restores the bytes. Otherwise it joins the token strings with spaces.
    """

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    word_end: str
    special_ids: dict[str, int]
    text_rules: dict
    decodes_to_bytes: bool


def load_vocabulary(filename: str, folder: str | None = None) -> Vocabulary:
    """Load `filename` from `folder`, which defaults to `$TOKENIZER_DIR`. Executors do not need access to the file."""
    spec = json.loads(
        Path(folder or os.environ["TOKENIZER_DIR"], filename).read_text(
            encoding="utf-8"
        )
    )
    if unsupported := _find_unsupported_features(spec):
        raise UnsupportedTokenizer(f"{filename} uses {', '.join(unsupported)}.")
    model = spec["model"]
    return Vocabulary(
        ids=model["vocab"],
        merges=[
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ],
        word_end=model.get("end_of_word_suffix") or "",
        special_ids={token["content"]: token["id"] for token in spec["added_tokens"]},
        text_rules={
            "normalizer": spec["normalizer"],
            "pre_tokenizer": spec["pre_tokenizer"],
        },
        decodes_to_bytes=spec["decoder"] is not None,
    )


def spelled_bytes(spelling: str) -> bytes:
    return spelling.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def _find_unsupported_features(spec: dict) -> list[str]:
    pre_tokenizers = _get_pipeline_steps(spec["pre_tokenizer"], "pretokenizers")
    unsupported = [
        f"the step {step['type']}"
        for step in _get_pipeline_steps(spec["normalizer"], "normalizers")
        + pre_tokenizers
        if not any(
            supported_step.items() <= step.items()
            for supported_step in _SUPPORTED_STEPS
        )
    ]
    if [step.get("use_regex") for step in pre_tokenizers] not in (
        [True],
        [None, False],
    ):
        unsupported.append("another pre-tokenizer than one pattern over bytes")
    if spec["model"]["type"] != "BPE":
        unsupported.append(f"the model {spec['model']['type']}")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {spec['decoder']['type']}")
    unsupported += [
        option for option in _UNSUPPORTED_MODEL_OPTIONS if spec["model"].get(option)
    ]
    return unsupported + [
        f"the added token {token['content']!r}"
        for token in spec["added_tokens"]
        if any(map(token.get, _UNSUPPORTED_TOKEN_OPTIONS))
        or any(map(str.isspace, token["content"]))
    ]


def _get_pipeline_steps(config: dict | None, steps_key: str) -> list[dict]:
    return config.get(steps_key, [config]) if config else []
