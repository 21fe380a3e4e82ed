from cardwatch.cli import main

raise SystemExit(main())
