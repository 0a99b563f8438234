"""Storage-agnostic DataFrame transformations.

Any key may be heavily skewed, so the operators follow two rules. Windows and many-to-many joins only run on
pre-aggregated data, usually one row per key and day. Rows that cannot be aggregated are joined through
:mod:`.joins`, which broadcasts when a size check passes and otherwise salts hot keys.
"""
