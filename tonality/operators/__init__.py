"""DataFrame operators, each ``DataFrame -> DataFrame`` so they chain with ``df.transform``."""
