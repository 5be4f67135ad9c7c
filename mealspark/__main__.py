"""Entry point for ``python -m mealspark``."""

from mealspark.cli import main

if __name__ == "__main__":
    main()
