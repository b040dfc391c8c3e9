"""DataFrame-to-DataFrame operators over span rows; each composes with ``df.transform``."""
