"""CLI entry point: ``python -m wardline`` or ``spark-submit wardline/__main__.py``."""

from wardline.cli import main

main()
