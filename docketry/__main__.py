import sys

from docketry.cli import main

sys.exit(main())
