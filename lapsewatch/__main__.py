"""Entry point for ``python -m lapsewatch``."""

from lapsewatch.cli import main

if __name__ == "__main__":
    main()
