import sys

from docketry.cli import build_parser, discover_commands, main
from docketry.llm import commands

sys.exit(
    main(
        parser=build_parser(
            discover_commands(commands),
            "docketry.llm",
            "From a corpus of texts to training data.",
        )
    )
)
