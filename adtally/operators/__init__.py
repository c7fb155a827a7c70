"""DataFrame -> DataFrame operators; each chains with ``df.transform``."""
