import sys

from tallyseq.cli import main

sys.exit(main())
