"""DataFrame transformations for decoding, rules, change replay and audits. None has persistent side effects."""
