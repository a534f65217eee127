from tripweave.cli import main

raise SystemExit(main())
