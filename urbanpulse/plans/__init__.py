"""Query plans: reporting views, analyses, dashboard datasets and cards,
business measures and daily panels. Each ``.sql`` file beside a module is an
independent statement of what the same-named function returns, written for
DuckDB over the raw feeds, and is used by the test-suite as an oracle."""
