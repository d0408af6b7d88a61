"""Column expressions used by the jobs: tokenizer, mail fields, grid and codecs."""
