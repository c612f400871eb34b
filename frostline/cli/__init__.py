"""Command-line interface, callable from any scheduler: ``python -m frostline FEED.toml COMMAND``."""
