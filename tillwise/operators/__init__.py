"""DataFrame transformations that turn the raw ledger into segments and recommendations."""
