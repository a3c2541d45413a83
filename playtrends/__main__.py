"""Entry point for ``python -m playtrends``."""

from playtrends.cli import main

if __name__ == "__main__":
    main()
