"""Entry point for ``python -m supplywarden`` and ``spark-submit``."""

from supplywarden.cli import main

if __name__ == "__main__":
    main()
