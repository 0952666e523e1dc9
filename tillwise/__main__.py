"""CLI entry point: ``python -m tillwise --help``."""

from tillwise.cli import main

if __name__ == "__main__":
    main()
