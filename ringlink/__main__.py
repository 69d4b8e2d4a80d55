"""Entry point for ``python -m ringlink`` and spark-submit."""

from ringlink.cli import main

if __name__ == "__main__":
    main()
