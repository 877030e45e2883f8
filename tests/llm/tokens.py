"""Reference tokenization, one full text at a time, for validating the optimized encoders."""

from functools import cache

from tokenizers import Tokenizer

_tokenizer = cache(Tokenizer.from_str)


def encode_reference_ids(vocabulary, text):
    """Return the token IDs of the full text, followed by the end-of-text ID."""
    encoding = _tokenizer(vocabulary.definition).encode(
        text or "", add_special_tokens=False
    )
    return [*encoding.ids, vocabulary.end_id]
