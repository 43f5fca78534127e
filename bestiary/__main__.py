from bestiary.cli import main

raise SystemExit(main())
