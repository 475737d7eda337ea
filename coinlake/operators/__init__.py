"""Table operators: validation, keyed selection, merges, upserts and sampling."""
