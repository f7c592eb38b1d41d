import sys

from tillwright.cli import main

sys.exit(main())
