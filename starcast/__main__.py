"""Entry point for `python -m starcast`."""

from starcast.cli import main

main()
