"""Load tokenizer files. Files are read on the driver and shipped with the job, so executors need no local copy."""

import os
from pathlib import Path


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("Pass the folder of the tokenizer files, or set TOKENIZER_DIR")
    return str(Path(folder, name))


def read_tokenizer(path: str) -> str:
    """Read a tokenizer definition in the tokenizers library's format and return it as a JSON string."""
    if Path(path).suffix != ".json":
        raise ValueError(f"{path} is not a .json file of the tokenizers library")
    return Path(path).read_text(encoding="utf-8")
