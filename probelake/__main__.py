"""Entry point of `python -m probelake`."""

from probelake.cli import main

if __name__ == "__main__":
    main()
